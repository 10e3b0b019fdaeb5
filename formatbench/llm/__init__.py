"""Preparing training text: counting, scoring, cleaning, de-duplicating, mixing and packing documents."""
