"""Parsing landed CSV and JSON Lines order exports, one record per row.

Landed exports arrive as a table of raw lines: ``line_id``, ``file_path``,
``line_no``, ``file_format`` (``csv`` or ``json``) and ``text``, one record per
row (a quoted CSV field may hold line breaks, so a record can span physical
lines). Parsing is a per-row projection that runs inside whole-stage code
generation: ``from_csv`` splits CSV records and ``try_parse_json`` turns JSON
records into variants whose field types can be checked exactly. No shuffle is
involved, so the parse scales with the number of tasks.

Rules shared by both formats: one trailing carriage return is dropped; blank
lines are skipped; CSV line 1 of a file is its header and is skipped. A record
is accepted when it has the 23 declared fields, the first 19 are present,
``quantity`` is an integer and the five money columns and ``customer_rating``
are numbers; the rating is truncated toward zero to an int. Dates stay text.
Every other non-header, non-blank line is rejected with a reason.

CSV specifics: fields are comma-separated; a double-quoted field may hold
commas, line breaks and doubled quotes; an unclosed quote, or text after a
closing quote, rejects the line (a quote inside an unquoted field is text); an
empty field is null (so an empty string reads as null); other text is kept as
is, with no trimming (``NA`` stays text).

JSON specifics: the line must be one JSON object; keys match the declared
columns exactly (case matters) and other keys are ignored; a repeated key keeps
its last value; a missing key or
JSON null is null; string columns must hold JSON strings, ``quantity`` a JSON
integer and the numeric columns JSON numbers. Escapes are decoded. Empty
strings stay empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formatbench.schema import MONEY_COLUMNS, ORDER_COLUMNS, ORDER_FIELDS, REQUIRED_COLUMNS

LINE_COLUMNS = ["line_id", "file_path", "line_no", "file_format", "text"]
SOURCE_COLUMNS = ["source_path", "source_line"]
LANDED_COLUMNS = ORDER_COLUMNS + SOURCE_COLUMNS
# Accepted records as landed: the declared record plus where each line came from.
LANDED_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in ORDER_FIELDS]
    + [T.StructField("source_path", T.StringType(), True), T.StructField("source_line", T.LongType(), True)]
)

_CORRUPT = "_malformed"
# Every field is read as text first; types are checked and applied afterwards.
_CSV_FIELDS = ", ".join(f"`{name}` STRING" for name in ORDER_COLUMNS + [_CORRUPT])
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    # Keeps CRLF inside quoted fields as written instead of normalising it.
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
}

# One well-formed CSV record: fields separated by commas, each either quoted
# (any text, inner quotes doubled, closed before the next comma or the end) or
# unquoted (not starting with a quote, no line breaks). Possessive quantifiers
# keep matching linear on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n][^,\r\n]*+|)'
CSV_RECORD_PATTERN = rf"^{_FIELD}(?:,{_FIELD})*+\z"

# An optionally signed run of digits, and a decimal number with optional exponent.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

_NUMERIC_COLUMNS = MONEY_COLUMNS + ["customer_rating"]
# The type each JSON field is read as; the rating is truncated to int afterwards.
_JSON_VALUE_TYPES = {
    name: "double" if name == "customer_rating" else dtype.simpleString() for name, dtype in ORDER_FIELDS
}
_JSON_STRUCT = "struct<" + ",".join(f"`{name}`:{kind}" for name, kind in _JSON_VALUE_TYPES.items()) + ">"


def _any(conditions: list[Column]) -> Column:
    result = conditions[0]
    for condition in conditions[1:]:
        result = result | condition
    return result


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The label of the first failing check, or null when all pass."""
    reason = F.lit(None).cast("string")
    for failed, label in reversed(checks):
        reason = F.when(failed, F.lit(label)).otherwise(reason)
    return reason


def _fits_int(value: Column) -> Column:
    """Whether a number, truncated toward zero, is a 32-bit integer; NaN is none."""
    return ~F.isnan(value) & (value > -(2.0**31) - 1) & (value < 2.0**31)


def clean_text(text: Column) -> Column:
    """The record text with one trailing carriage return dropped."""
    return F.regexp_replace(text, r"\r\z", "")


def line_kind(lines: DataFrame) -> Column:
    """``header``, ``blank`` or ``record`` for each landed line."""
    text = clean_text(F.col("text"))
    return (
        F.when((F.col("file_format") == "csv") & (F.col("line_no") == 1), F.lit("header"))
        .when(text == "", F.lit("blank"))
        .otherwise(F.lit("record"))
    )


def _well_formed_csv(text: Column) -> Column:
    """Whether a CSV record has the shape of ``CSV_RECORD_PATTERN``.

    A record without any quote is well formed unless it holds a line break,
    so the pattern only runs on records that quote something.
    """
    return F.when(
        F.instr(text, '"') == 0, ~(F.instr(text, "\n") > 0) & ~(F.instr(text, "\r") > 0)
    ).otherwise(F.regexp_like(text, F.lit(CSV_RECORD_PATTERN)))


def parse_json_value(text: Column) -> Column:
    """A JSON text as a variant; null when it is not one valid JSON value.

    The text is read as the first of two elements, the second being its length.
    Anything after a valid value would come between them or end the list early,
    so the list must have just these two. The parser refuses an object that
    repeats a key. Such a text is read again as a map, and the last value of each
    key is kept, as common JSON parsers do.
    """
    length = F.length(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), length, F.lit("]")))

    def first_if_alone(pair: Column) -> Column:
        alone = (F.try_variant_get(pair, "$[1]", "int") == length) & F.try_variant_get(pair, "$[2]", "variant").isNull()
        return F.when(pair.isNull(), F.to_variant_object(F.map_from_entries(last))).when(alone, F.try_variant_get(pair, "$[0]", "variant"))

    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    maps = F.from_json(F.concat(F.lit("["), text, F.lit(',{"length":'), length, F.lit("}]")), "array<map<string,variant>>", strict)
    whole = (F.size(maps) == 2) & (F.try_variant_get(F.get(maps, 1)["length"], "$", "int") == length)
    entries = F.map_entries(F.when(whole, F.get(maps, 0)))
    last = F.filter(
        entries,
        lambda entry, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
            lambda later: later["key"] == entry["key"],
        ),
    )
    # The lambda has its argument evaluated once.
    return F.transform(F.array(pair), first_if_alone)[0]


def _split(lines: DataFrame, parsers: tuple[str, ...]) -> DataFrame:
    """Stage 1: each line's kind, and its raw split by its own format only."""
    text = clean_text(F.col("text"))
    fmt = F.col("file_format")
    columns = [*[F.col(c) for c in lines.columns], line_kind(lines).alias("kind")]
    if "csv" in parsers:
        columns += [
            F.when(fmt == "csv", F.from_csv(text, F.lit(_CSV_FIELDS), _CSV_OPTIONS)).alias("_f"),
            F.when(fmt == "csv", _well_formed_csv(text)).alias("_well_formed"),
        ]
    if "json" in parsers:
        columns += [
            F.when(fmt == "json", parse_json_value(text)).alias("_v"),
        ]
    return lines.select(*columns)


def _csv_typed() -> list[Column]:
    """Stage 2 for CSV records: typed values ``_c_<column>`` and what the checks need."""
    raw = {c: F.col(f"_f.{c}") for c in ORDER_COLUMNS}

    def number(c: str) -> Column:
        return F.when(F.regexp_like(raw[c], F.lit(NUMBER_PATTERN)), raw[c].try_cast("double"))

    quantity = F.when(F.regexp_like(raw["quantity"], F.lit(INTEGER_PATTERN)), raw["quantity"].try_cast("int"))
    typed = []
    for name in ORDER_COLUMNS:
        if name == "quantity":
            typed.append(quantity.alias("_c_quantity"))
        elif name in _NUMERIC_COLUMNS:
            typed.append(number(name).alias(f"_c_{name}"))
        else:
            typed.append(raw[name].alias(f"_c_{name}"))
    present = [raw[c].isNotNull().alias(f"_c_has_{c}") for c in _NUMERIC_COLUMNS + ["quantity"]]
    return [F.col("_well_formed"), F.col(f"_f.{_CORRUPT}").alias("_c_malformed"), *present, *typed]


def _csv_reason() -> Column:
    """Stage 3 for CSV records: the first rule the record breaks, or null."""
    typed_missing = _NUMERIC_COLUMNS + ["quantity"]
    required_missing = [
        ~F.col(f"_c_has_{c}") if c in typed_missing else F.col(f"_c_{c}").isNull() for c in REQUIRED_COLUMNS
    ]
    return _first_reason(
        [
            (~F.col("_well_formed"), "bad_quoting"),
            (F.col("_c_malformed").isNotNull(), "field_count"),
            (_any(required_missing), "missing_required"),
            (F.col("_c_quantity").isNull(), "bad_quantity"),
            (_any([F.col(f"_c_{c}").isNull() & F.col(f"_c_has_{c}") for c in _NUMERIC_COLUMNS]), "bad_number"),
            (~_fits_int(F.col("_c_customer_rating")), "bad_number"),
        ]
    )


def _signature_pattern(allowed: dict[int, str]) -> str:
    """A regex over a ``|``-joined type signature; position k must match ``allowed[k]``."""
    tokens = [f"({allowed[k]})" if k in allowed else "[^|]*" for k in range(len(ORDER_COLUMNS))]
    return "^" + "[|]".join(tokens) + "$"


_ABSENT = "MISSING|VOID"
_NUMBER_TYPES = r"BIGINT|DOUBLE|FLOAT|DECIMAL[(][0-9]+,[0-9]+[)]"
# Per rule, what each position of a record's JSON type signature may hold.
_JSON_RULES = [
    (
        "missing_required",
        _signature_pattern({k: f"(?!({_ABSENT})([|]|$))[^|]*" for k in range(len(REQUIRED_COLUMNS))}),
    ),
    (
        "not_a_string",
        _signature_pattern(
            {
                k: f"STRING|{_ABSENT}"
                for k, (name, dtype) in enumerate(ORDER_FIELDS)
                if isinstance(dtype, T.StringType)
            }
        ),
    ),
    ("bad_quantity", _signature_pattern({ORDER_COLUMNS.index("quantity"): "BIGINT"})),
    (
        "bad_number",
        _signature_pattern({ORDER_COLUMNS.index(c): f"{_NUMBER_TYPES}|{_ABSENT}" for c in _NUMERIC_COLUMNS}),
    ),
]


def _json_typed() -> list[Column]:
    """Stage 2 for JSON records: the record's type signature and its typed values.

    The JSON type of every declared field is read once into a compact
    signature (``STRING|STRING|...|BIGINT|DECIMAL(4,2)|...``, ``MISSING`` for an
    absent key, ``VOID`` for JSON null); each rule is then one regular
    expression over it, which keeps the generated code small. The values come
    out in one cast of the whole object to the declared struct (``_j``); that
    cast only matters for accepted records, whose field types all fit it. The
    quantity is also read on its own, so an out-of-range quantity is named as
    such.
    """
    v = F.col("_v")
    signature = F.concat_ws(
        "|",
        *[
            F.coalesce(F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant")), F.lit("MISSING"))
            for name in ORDER_COLUMNS
        ],
    )
    return [
        F.coalesce(~F.schema_of_variant(v).startswith("OBJECT"), F.lit(True)).alias("_j_not_object"),
        signature.alias("_j_signature"),
        F.try_variant_get(v, "$.quantity", "int").alias("_j_quantity"),
        F.try_variant_get(v, "$", _JSON_STRUCT).alias("_j"),
    ]


def _json_reason() -> Column:
    """Stage 3 for JSON records: the first rule the record breaks, or null."""
    checks = [(F.col("_j_not_object"), "not_json_object")]
    for label, pattern in _JSON_RULES:
        failed = ~F.regexp_like(F.col("_j_signature"), F.lit(pattern))
        if label == "bad_quantity":
            failed = failed | F.col("_j_quantity").isNull()
        if label == "bad_number":
            rating = F.col("_j")["customer_rating"]
            failed = failed | (rating.isNotNull() & ~_fits_int(rating))
        checks.append((failed, label))
    return _first_reason(checks)


def _parse(lines: DataFrame, parsers: tuple[str, ...]) -> DataFrame:
    """Every line parsed by its own format in one pass over the input.

    Output: the line columns, ``kind`` (header, blank or record), ``reason``
    (null for accepted records) and the 23 typed order columns. A record of a
    format without a parser here is rejected as ``unknown_format``.
    """
    fmt = F.col("file_format")
    staged = _split(lines, parsers)
    stage_two = [*[F.col(c) for c in lines.columns], F.col("kind")]
    if "csv" in parsers:
        stage_two += _csv_typed()
    if "json" in parsers:
        stage_two += _json_typed()
    typed = staged.select(*stage_two)

    reason = F.lit("unknown_format")
    columns = {name: F.lit(None).cast(dtype) for name, dtype in ORDER_FIELDS}
    value_of = {"json": lambda name: F.col("_j")[name], "csv": lambda name: F.col(f"_c_{name}")}
    for parser, parser_reason in (("json", _json_reason), ("csv", _csv_reason)):
        if parser in parsers:
            reason = F.when(fmt == parser, parser_reason()).otherwise(reason)
            for name in ORDER_COLUMNS:
                columns[name] = F.when(fmt == parser, value_of[parser](name)).otherwise(columns[name])
    finished = [
        F.when(_fits_int(columns[name]), columns[name].cast("int")).alias(name) if name == "customer_rating" else columns[name].alias(name)
        for name in ORDER_COLUMNS
    ]
    return typed.select(
        *[F.col(c) for c in lines.columns],
        "kind",
        F.when(F.col("kind") == "record", reason).alias("reason"),
        *finished,
    )


def parse_csv_records(lines: DataFrame) -> DataFrame:
    """CSV lines parsed into typed order columns plus ``reason`` (null when accepted)."""
    return _parse(lines.where(F.col("file_format") == "csv"), ("csv",))


def parse_json_records(lines: DataFrame) -> DataFrame:
    """JSON lines parsed into typed order columns plus ``reason`` (null when accepted)."""
    return _parse(lines.where(F.col("file_format") == "json"), ("json",))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Every landed line, parsed by its own format in a single scan of the lines.

    Output: the line columns, ``kind`` (header, blank or record), ``reason``
    (null for accepted records) and the 23 typed order columns. Lines of an
    unknown format are records rejected as ``unknown_format``.
    """
    return _parse(lines, ("csv", "json"))


def _rows_where(parsed: DataFrame, keep, columns: list[Column]) -> DataFrame:
    """The ``columns`` of rows where ``keep(row)`` holds, without a Filter operator.

    A Filter on the parse outcome would be pushed below the parsing projection
    with the parse expressions substituted into it, parsing every line twice.
    Packing each row into a one-element array, dropping it there and
    ``inline``-ing the rest keeps the parse where it is: generated columns are
    a barrier to predicate pushdown, and later filters stop above it too.
    """
    packed = F.filter(F.array(F.struct(*columns)), keep)
    return parsed.select(F.inline(packed))


def accepted_orders(parsed: DataFrame) -> DataFrame:
    """Accepted records as typed order rows with their source file and line."""
    return _rows_where(
        parsed,
        lambda row: (row["_kind"] == "record") & row["_reason"].isNull(),
        [
            *[F.col(c) for c in ORDER_COLUMNS],
            F.col("file_path").alias("source_path"),
            F.col("line_no").alias("source_line"),
            F.col("kind").alias("_kind"),
            F.col("reason").alias("_reason"),
        ],
    ).drop("_kind", "_reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected records: the line as landed and the reason."""
    return _rows_where(
        parsed,
        lambda row: (row["_kind"] == "record") & row["reason"].isNotNull(),
        [*[F.col(c) for c in LINE_COLUMNS], F.col("reason"), F.col("kind").alias("_kind")],
    ).drop("_kind")


def scan_csv(lines: DataFrame) -> DataFrame:
    """Typed order rows from the accepted CSV lines."""
    return accepted_orders(parse_csv_records(lines.where(F.col("file_format") == "csv")))


def scan_json(lines: DataFrame) -> DataFrame:
    """Typed order rows from the accepted JSON lines."""
    return accepted_orders(parse_json_records(lines.where(F.col("file_format") == "json")))


def scan_exports(lines: DataFrame) -> DataFrame:
    """Typed order rows from every accepted line, CSV and JSON together."""
    return accepted_orders(parse_export_lines(lines))


def export_line_errors(lines: DataFrame) -> DataFrame:
    """The quarantine: every non-header, non-blank line that neither parser accepts."""
    return rejected_lines(parse_export_lines(lines))


# Spark type names for the variant types that a JSON value can have.
_VARIANT_TO_SPARK = [
    ("BIGINT", "bigint"),
    ("DOUBLE", "double"),
    ("FLOAT", "double"),
    ("DECIMAL", "double"),
    ("BOOLEAN", "boolean"),
    ("STRING", "string"),
]

# ISO date-times as the exports write them, with optional fractional seconds.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$"


def _spark_type(type_name: Column) -> Column:
    spark_type = F.lit("string")
    for variant_name, spark_name in reversed(_VARIANT_TO_SPARK):
        spark_type = F.when(type_name.startswith(variant_name), F.lit(spark_name)).otherwise(spark_type)
    return spark_type


def _json_field_types(records: DataFrame) -> DataFrame:
    """Per object key: earliest position in the text, merged JSON type and non-null count.

    Each object is exploded into its (key, value) fields with a lateral
    ``variant_explode``, and the values' types are merged per key by
    ``schema_of_variant_agg``, which combines map-side. Positions come from the
    key order in the text, since a variant stores its keys sorted.
    """
    spark = records.sparkSession
    text = clean_text(F.col("text"))
    objects = records.select(
        F.try_parse_json(text).alias("_v"), F.json_object_keys(text).alias("_keys")
    )
    fields = objects.lateralJoin(spark.tvf.variant_explode(F.col("_v").outer()))
    merged = fields.groupBy(F.col("key").alias("column_name")).agg(
        F.min(F.array_position(F.col("_keys"), F.col("key")) - 1).alias("_pos"),
        F.schema_of_variant_agg("value").alias("_type"),
        F.count(F.when(~F.is_variant_null("value"), F.lit(1))).alias("values"),
    )
    return merged.select(
        F.lit("json").alias("file_format"),
        (F.col("_pos") + 1).cast("int").alias("position"),
        "column_name",
        _spark_type(F.col("_type")).alias("data_type"),
        "values",
    )


_CSV_KINDS = ["int", "bigint", "double", "timestamp", "boolean"]


def _csv_field_types(lines: DataFrame, width: int) -> DataFrame:
    """Per header position: name, the narrowest type fitting every value, non-null count.

    Records are split with ``from_csv`` and unpivoted to (position, value), so
    one small aggregate with map-side combining counts, per position, the
    values fitting each candidate type.
    """
    text = clean_text(F.col("text"))
    names = [f"_c{i}" for i in range(width)]
    ddl = ", ".join(f"`{n}` STRING" for n in names)
    options = {k: v for k, v in _CSV_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    headers = lines.where(F.col("line_no") == 1).select(
        F.posexplode(F.split(text, ",")).alias("_pos", "_name"), "line_id"
    ).groupBy("_pos").agg(F.min_by("_name", "line_id").alias("column_name"))
    split = lines.where((F.col("line_no") != 1) & (text != "")).select(
        F.from_csv(text, F.lit(ddl), options).alias("_f")
    )
    values = split.select(F.posexplode(F.array(*[F.col(f"_f.{n}") for n in names])).alias("_pos", "v"))
    v = F.col("v")
    fits = {
        "int": F.regexp_like(v, F.lit(INTEGER_PATTERN)) & v.try_cast("int").isNotNull(),
        "bigint": F.regexp_like(v, F.lit(INTEGER_PATTERN)) & v.try_cast("bigint").isNotNull(),
        "double": F.regexp_like(v, F.lit(NUMBER_PATTERN)),
        "timestamp": F.regexp_like(v, F.lit(TIMESTAMP_PATTERN)),
        "boolean": F.lower(v).isin("true", "false"),
    }
    counts = values.groupBy("_pos").agg(
        F.count(v).alias("values"),
        *[F.count(F.when(test, F.lit(1))).alias(kind) for kind, test in fits.items()],
    )
    data_type = F.lit("string")
    for kind in reversed(_CSV_KINDS):
        data_type = F.when((F.col("values") > 0) & (F.col(kind) == F.col("values")), F.lit(kind)).otherwise(
            data_type
        )
    return counts.join(headers, on="_pos", how="inner").select(
        F.lit("csv").alias("file_format"),
        (F.col("_pos") + 1).cast("int").alias("position"),
        "column_name",
        data_type.alias("data_type"),
        "values",
    )


def infer_export_schema(lines: DataFrame) -> DataFrame:
    """Column names and types of the landed exports, inferred from all their records.

    CSV names come from the header lines and types from every record: the
    narrowest of int, bigint, double, timestamp and boolean that fits every
    non-empty value, else string. JSON names are the object keys and types the
    merge of every value's JSON type (integers as bigint, other numbers as
    double, mixed or nested values as string). Both are aggregates with
    map-side combining. Output: file_format, position, column_name,
    data_type, values (non-null count).
    """
    csv_lines = lines.where(F.col("file_format") == "csv")
    widest = csv_lines.where(F.col("line_no") == 1).agg(
        F.max(F.size(F.split(clean_text(F.col("text")), ",")))
    ).first()[0]
    json_records = lines.where(
        (F.col("file_format") == "json") & F.try_parse_json(clean_text(F.col("text"))).isNotNull()
        & F.ltrim(F.col("text")).startswith("{")
    )
    result = _json_field_types(json_records)
    if widest:
        result = _csv_field_types(csv_lines, int(widest)).unionByName(result)
    return result
