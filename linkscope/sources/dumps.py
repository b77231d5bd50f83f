"""MySQL dump files, staged as lines, read into statements, a column catalog, tuples and typed tables.

Input is a table of dump lines: (file_name, line_no, line bytes). A statement is the run of lines of one file from a
line that is neither blank nor a `--` comment to the next line whose last byte is ';', joined with newlines.

All text work runs on the bytes decoded as ISO-8859-1, which maps every byte to one character and back, so values
that are not valid UTF-8 survive exactly; results are encoded back to bytes at the end. The regular expressions
use possessive quantifiers: plain greedy ones recurse per character and overflow the stack on long values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkscope.operators.sequence import exclusive_running
from linkscope.session import staged

LATIN1 = "ISO-8859-1"
KEPT_KINDS = ("DROP", "CREATE", "INSERT")

# Patterns over ISO-8859-1 text. A tuple is a parenthesised run of unquoted text and quoted strings; a field is a
# quoted string or a run without commas and quotes, with blanks around it; a token of a quoted string is an escape, a doubled quote or a
# plain run.
TUPLE_PATTERN = r"(?s)\(((?:[^'()]++|'(?:[^'\\]++|\\.|'')*+')*+)\)"
FIELD_PATTERN = r"(?s)\s*+('(?:[^'\\]++|\\.|'')*+'|[^,']++)\s*+(?:,|$)"
TOKEN_PATTERN = r"(?s)(\\.|''|[^\\']++|\\)"
TABLE_NAME_PATTERN = (
    r"(?is)^\s*+(?:DROP\s++TABLE(?:\s++IF\s++EXISTS)?|CREATE\s++TABLE(?:\s++IF\s++NOT\s++EXISTS)?"
    r"|INSERT\s++(?:IGNORE\s++)?INTO)\s++`([^`]++)`"
)
VALUES_PATTERN = r"(?is)^\s*+INSERT\s++(?:IGNORE\s++)?INTO\s++`[^`]++`\s*+VALUES\s*+(.*)$"
COLUMN_LINE_PATTERN = r"^\s*+`[^`]++`"
COLUMN_NAME_PATTERN = r"^\s*+`([^`]++)`"
COLUMN_REST_PATTERN = r"(?s)^\s*+`[^`]++`\s*+(.*)$"
SOURCE_TYPE_PATTERN = r"(?s)^(.*?)(?:\s+(?:NOT|NULL|DEFAULT|AUTO_INCREMENT)\b.*)?,?\s*$"

# MySQL escapes inside quoted strings and what they stand for.
ESCAPES = {
    "\\0": "\x00",
    "\\n": "\n",
    "\\r": "\r",
    "\\t": "\t",
    "\\Z": "\x1a",
    "\\'": "'",
    '\\"': '"',
    "\\\\": "\\",
    "''": "'",
}


def _latin1(c: Column) -> Column:
    return F.decode(c, LATIN1)


def _bytes(c: Column) -> Column:
    return F.encode(c, LATIN1)


def line_states(dump_lines: DataFrame) -> DataFrame:
    """Where every line stands in its file's statements, without the line's text.

    One row per line of a finished statement: (file_name, line_no, start_line, ends, statement_no, kind, table_name,
    piece_line, piece_lines). A piece is what a task can parse alone: a whole statement, or, in an INSERT over many
    lines, the lines from one that begins a tuple to the next such line. `statement_no` counts the file's DROP, CREATE
    and INSERT statements from 1 and is NULL for others.

    Each line is reduced to a few numbers that add up in any grouping (last end, last candidate, quotes so far), so
    windows and shuffles carry these numbers only. They are written to the shared scratch folder, so the text is read
    once for them, and Spark knows their size: small ones are sent to the text, for others the text moves once.
    """
    text = F.col("text")
    first_word = F.upper(F.regexp_extract("text", r"^\s*+([A-Za-z]++)", 1))
    is_end = text.endswith(";")
    # A line that ends a statement has no later line whose quotes it could open.
    quotes = F.when(is_end, 0).otherwise(F.length(F.regexp_replace("text", r"(?s)\\.?+|[^'\\]++", "")))
    lines = dump_lines.select("file_name", "line_no", _latin1(F.col("line")).alias("text"))
    flags = lines.select(
        "file_name", "line_no",
        ((F.trim(text, F.lit(" \t\r\n\x0b\x0c")) != "") & ~text.startswith("--")).alias("is_candidate"),
        is_end.alias("ends"),
        first_word.alias("kind"),
        F.when(first_word.isin(*KEPT_KINDS), F.regexp_extract("text", TABLE_NAME_PATTERN, 1)).alias("table_name"),
        text.rlike(r"^\s*+(?:,\s*+)?\(").alias("opens_tuple"),
        quotes.alias("quotes"),
    )
    flagged = staged(flags, "dump-line-flags")
    line = F.col("line_no")
    running = exclusive_running(
        flagged, ["file_name"], "line_no",
        {
            "prev_end": (F.when(F.col("ends"), line), "max"),
            "prev_candidate": (F.when(F.col("is_candidate"), line), "max"),
            "quotes_before": (F.col("quotes"), "sum"),
        },
    )
    is_open = F.coalesce("prev_candidate", F.lit(-1)) > F.coalesce("prev_end", F.lit(-1))
    odd = F.col("quotes_before") % 2
    marked = running.withColumn("starts", F.col("is_candidate") & ~is_open).where(is_open | F.col("starts"))
    start = F.struct(line.alias("line"), odd.alias("odd"), "kind", "table_name")
    kept = F.col("starts") & F.col("kind").isin(*KEPT_KINDS)
    placed = exclusive_running(
        marked, ["file_name"], "line_no",
        {
            "open_start": (F.when(F.col("starts"), start), "max"),
            "kept_before": (kept.cast("int"), "sum"),
            # Quotes count from the statement's start, which is not known yet: keep the last tuple for either case.
            "tuple_if_even": (F.when(F.col("opens_tuple") & (odd == 0), line), "max"),
            "tuple_if_odd": (F.when(F.col("opens_tuple") & (odd == 1), line), "max"),
        },
    ).withColumn("start", F.when(F.col("starts"), start).otherwise(F.col("open_start")))
    tuple_before = F.when(F.col("start.odd") == 0, F.col("tuple_if_even")).otherwise(F.col("tuple_if_odd"))
    opens_piece = F.col("opens_tuple") & (odd == F.col("start.odd"))
    piece_line = F.when(F.col("start.kind") != "INSERT", F.col("start.line")).otherwise(
        F.greatest("start.line", F.when(opens_piece, line).otherwise(tuple_before))
    )
    last_ends = flagged.where("ends").groupBy("file_name").agg(F.max("line_no").alias("last_end"))
    is_kept = F.col("start.kind").isin(*KEPT_KINDS)
    states = placed.join(last_ends, "file_name").where(F.col("start.line") <= F.col("last_end")).select(
        "file_name", "line_no", F.col("start.line").alias("start_line"), "ends",
        F.when(is_kept, F.col("kept_before") + kept.cast("int")).cast("int").alias("statement_no"),
        F.col("start.kind").alias("kind"),
        F.nullif(F.decode(_bytes(F.col("start.table_name")), "UTF-8"), F.lit("")).alias("table_name"),
        piece_line.alias("piece_line"),
    )
    piece_lines = F.count(F.lit(1)).over(Window.partitionBy("file_name", "piece_line"))
    return staged(states.withColumn("piece_lines", piece_lines), "dump-line-states")


def _pieces(dump_lines: DataFrame, states: DataFrame, key: str, lines_in_key: Column) -> DataFrame:
    """Text of the lines in `states`, joined with newlines per `key`. Only keys of several lines are grouped."""
    labels = ["file_name", key, "statement_no", "kind", "table_name"]
    with_text = dump_lines.select("file_name", "line_no", _latin1(F.col("line")).alias("text")).join(
        states.withColumn("is_single", lines_in_key), ["file_name", "line_no"]
    )
    parts = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    several = with_text.where(~F.col("is_single")).groupBy(*labels).agg(parts.alias("parts")).select(
        *labels, F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("text")
    )
    return with_text.where("is_single").select(*labels, "text").unionByName(several)


def statements(dump_lines: DataFrame, states: DataFrame | None = None, kinds: tuple[str, ...] = KEPT_KINDS) -> DataFrame:
    """Whole statements of the given kinds: (file_name, start_line, statement_no, kind, table_name, text).

    `text` is ISO-8859-1 text. A statement is one row here, however long; `tuples` reads INSERTs piece by piece.
    """
    states = states if states is not None else line_states(dump_lines)
    whole = _pieces(
        dump_lines, states.where(F.col("kind").isin(*kinds)), "start_line",
        F.col("ends") & (F.col("start_line") == F.col("line_no")),
    )
    # The name may stand on a later line than the statement's first word.
    name = F.nullif(F.decode(_bytes(F.regexp_extract("text", TABLE_NAME_PATTERN, 1)), "UTF-8"), F.lit(""))
    return whole.withColumn("table_name", F.coalesce("table_name", name))


def statement_table(dump_lines: DataFrame) -> DataFrame:
    """Kept statements as (file_name, statement_no, kind, table_name, statement bytes)."""
    return statements(dump_lines).select(
        "file_name", "statement_no", "kind", "table_name", _bytes(F.col("text")).alias("statement")
    )


def spark_type_of(source_type: Column) -> Column:
    """The Spark type name for a MySQL column type, as lower-case text."""
    base = F.lower(F.regexp_extract(source_type, r"^\s*+([A-Za-z]++)", 1))
    unsigned = F.lower(source_type).contains("unsigned")
    decimal_args = F.regexp_extract(source_type, r"\(\s*+([0-9]++\s*+,\s*+[0-9]++)\s*+\)", 1)
    return (
        F.when(base.isin("tinyint", "smallint", "mediumint"), F.lit("int"))
        .when(base.isin("int", "integer"), F.when(unsigned, F.lit("bigint")).otherwise(F.lit("int")))
        .when(base == "bigint", F.when(unsigned, F.lit("decimal(20,0)")).otherwise(F.lit("bigint")))
        .when(base.isin("double", "float", "real"), F.lit("double"))
        .when(
            base.isin("decimal", "numeric"),
            F.concat(F.lit("decimal("), F.regexp_replace(decimal_args, r"\s", ""), F.lit(")")),
        )
        .when(base.isin("enum", "set"), F.lit("string"))
        .when(base.isin("timestamp", "datetime"), F.lit("timestamp"))
        .when(base == "date", F.lit("date"))
        .otherwise(F.lit("binary"))
    )


def column_catalog(dump_lines: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """One row per column line of every CREATE TABLE: (file_name, table_name, ordinal, column_name, source_type,
    nullable, spark_type). Key lines are skipped; ordinal counts from 1.

    `states` may pass the result of `line_states`."""
    creates = statements(dump_lines, states, ("CREATE",))
    column_lines = F.filter(F.split("text", "\n"), lambda s: s.rlike(COLUMN_LINE_PATTERN))
    cols = creates.select("file_name", "table_name", F.posexplode(column_lines).alias("pos", "line"))
    rest = F.regexp_extract("line", COLUMN_REST_PATTERN, 1)
    source = F.regexp_replace(F.trim(F.regexp_extract(rest, SOURCE_TYPE_PATTERN, 1)), r",$", "")

    def utf8(c: Column) -> Column:
        return F.decode(_bytes(c), "UTF-8")

    return cols.select(
        "file_name",
        "table_name",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        utf8(F.regexp_extract("line", COLUMN_NAME_PATTERN, 1)).alias("column_name"),
        utf8(F.trim(source)).alias("source_type"),
        (~F.upper(rest).contains("NOT NULL")).alias("nullable"),
        spark_type_of(source).alias("spark_type"),
    )


def _unquote(field: Column) -> Column:
    """A field's value as ISO-8859-1 text: NULL for bare NULL, quoted strings unescaped, other text as written."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    tokens = F.regexp_extract_all(inner, F.lit(TOKEN_PATTERN), 1)
    mapping = F.create_map(*[x for k, v in ESCAPES.items() for x in (F.lit(k), F.lit(v))])
    unescaped = F.array_join(F.transform(tokens, lambda t: F.coalesce(mapping[t], t)), "")
    needs_work = (F.instr(inner, "\\") > 0) | (F.instr(inner, "'") > 0)
    quoted = F.when(needs_work, unescaped).otherwise(inner)
    bare = F.trim(field)
    return F.when(field.startswith("'"), quoted).when(F.upper(bare) == "NULL", F.lit(None)).otherwise(bare)


def tuples(dump_lines: DataFrame, states: DataFrame | None = None, with_row_numbers: bool = True) -> DataFrame:
    """Every tuple of every INSERT: (file_name, table_name, [row_no,] fields) with fields as ISO-8859-1 text.

    An INSERT over many lines is read tuple by tuple, not as one row. `row_no` is the tuple's position among all
    tuples of its file, from 1. Text that belongs to no tuple stops the job.
    """
    states = states if states is not None else line_states(dump_lines)
    # Only an INSERT's first piece keeps the number; the others start with a tuple.
    inserts = states.where(F.col("kind") == "INSERT").withColumn(
        "statement_no", F.when(F.col("piece_line") == F.col("start_line"), F.col("statement_no"))
    )
    pieces = _pieces(dump_lines, inserts, "piece_line", F.col("piece_lines") == 1)
    is_first = F.col("statement_no").isNotNull()
    values = F.when(is_first, F.regexp_extract("text", VALUES_PATTERN, 1)).otherwise(F.col("text"))
    has_header = ~is_first | F.col("text").rlike(VALUES_PATTERN)
    with_tuples = pieces.select(
        "file_name", "table_name", "piece_line", has_header.alias("has_header"), values.alias("values"),
        F.regexp_extract_all(values, F.lit(TUPLE_PATTERN), 1).alias("tuples"),
    )
    # Tuples joined by single commas leave nothing over; only other layouts need a look at what lies between them.
    covered = F.aggregate("tuples", F.lit(0), lambda total, t: total + F.length(t) + 3)
    between = F.regexp_replace("values", TUPLE_PATTERN, "")
    whole = F.col("has_header") & ((F.length("values") == covered) | between.rlike(r"^[\s,]*+;?\s*+$"))
    unread = F.raise_error(
        F.concat(F.lit("text between the tuples of "), F.coalesce("table_name", F.lit("?")), F.lit(" in "), "file_name")
    )
    checked = with_tuples.select(
        "file_name", "table_name", "piece_line", F.when(whole, F.col("tuples")).otherwise(unread).alias("tuples")
    )
    cols = ["file_name", "table_name"]
    if with_row_numbers:
        counts = checked.select("file_name", "piece_line", F.size("tuples").alias("n_tuples"))
        before = exclusive_running(counts, ["file_name"], "piece_line", {"tuples_before": (F.col("n_tuples"), "sum")})
        checked = checked.join(staged(before.drop("n_tuples"), "dump-tuple-counts"), ["file_name", "piece_line"])
        cols.append("tuples_before")
    # The outer form keeps Spark from testing the list for emptiness first, which would parse the text twice.
    exploded = checked.select(*cols, F.posexplode_outer("tuples").alias("pos", "tuple")).where(F.col("tuple").isNotNull())
    fields = F.transform(F.regexp_extract_all("tuple", F.lit(FIELD_PATTERN), 1), _unquote)
    row_no = [(F.col("tuples_before") + F.col("pos") + 1).cast("long").alias("row_no")] if with_row_numbers else []
    return exploded.select("file_name", "table_name", *row_no, fields.alias("fields"))


def rows_table(dump_lines: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Tuples with their fields as exact bytes: (file_name, table_name, row_no, fields array<binary>)."""
    t = tuples(dump_lines, states)
    return t.select("file_name", "table_name", "row_no", F.transform("fields", _bytes).alias("fields"))


def bad_tuples(dump_lines: DataFrame) -> DataFrame:
    """Tuples whose field count differs from the columns their table declares in the same file.

    Returns (file_name, table_name, row_no, fields, expected, field_values): both counts, and the values as exact
    bytes so that a tuple can be mended and loaded later.
    """
    states = line_states(dump_lines)
    declared = column_catalog(dump_lines, states).groupBy("file_name", "table_name").agg(
        F.count(F.lit(1)).cast("int").alias("expected")
    )
    found = rows_table(dump_lines, states).withColumnRenamed("fields", "field_values")
    return found.join(declared, ["file_name", "table_name"]).where(F.size("field_values") != F.col("expected")).select(
        "file_name", "table_name", "row_no", F.size("field_values").cast("int").alias("fields"), "expected",
        "field_values",
    )


class DumpSchemaError(ValueError):
    pass


def catalog_rows(catalog: DataFrame) -> list:
    """The column catalog on the driver: one small row per declared column."""
    return catalog.select("file_name", "table_name", "ordinal", "column_name", "spark_type").collect()


def table_schema(catalog: DataFrame | list, table_name: str) -> list[tuple[str, str]]:
    """The (column, spark type) list a table declares; all its files must agree. Collects only the catalog."""
    collected = catalog if isinstance(catalog, list) else catalog_rows(catalog)
    rows = [r for r in collected if r["table_name"] == table_name]
    per_file: dict[str, list[tuple[str, str]]] = {}
    for r in sorted(rows, key=lambda r: (r["file_name"], r["ordinal"])):
        per_file.setdefault(r["file_name"], []).append((r["column_name"], r["spark_type"]))
    layouts = {tuple(v) for v in per_file.values()}
    if not layouts:
        raise DumpSchemaError(f"no CREATE TABLE for {table_name}")
    if len(layouts) > 1:
        raise DumpSchemaError(f"files of {table_name} declare different columns: {sorted(per_file)}")
    return list(layouts.pop())


def _typed(value: Column, spark_type: str) -> Column:
    if spark_type == "binary":
        return _bytes(value)
    if spark_type == "string":
        return F.decode(_bytes(value), "UTF-8")
    if spark_type == "timestamp":
        return F.concat(value, F.lit("Z")).try_cast("timestamp")
    if spark_type == "date":
        return value.try_cast("date")
    return value.cast(spark_type)


def typed_table(
    dump_lines: DataFrame,
    table_name: str,
    catalog: DataFrame | None = None,
    states: DataFrame | None = None,
    layout: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """All tuples of `table_name`, over all files that declare it, as typed rows in declared column order.

    A tuple with the wrong number of fields fails the job when the rows are computed.
    """
    states = states if states is not None else line_states(dump_lines)
    catalog = catalog if catalog is not None else column_catalog(dump_lines, states)
    layout = layout or table_schema(catalog, table_name)
    declaring = catalog.where(F.col("table_name") == table_name).select("file_name").distinct()
    inserts = states.where(F.col("table_name") == table_name).join(declaring, "file_name", "left_semi")
    t = tuples(dump_lines, inserts, with_row_numbers=False)
    n = len(layout)
    check = F.when(F.size("fields") == n, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"tuple of {table_name} with "), F.size("fields").cast("string"),
                               F.lit(f" fields, {n} declared, in "), F.col("file_name")))
    )
    return t.where(check).select(
        *[_typed(F.col("fields")[i], spark_type).alias(name) for i, (name, spark_type) in enumerate(layout)]
    )


def dumped_tables(catalog: DataFrame | list) -> list[str]:
    collected = catalog if isinstance(catalog, list) else catalog_rows(catalog)
    return sorted({r["table_name"] for r in collected})


SPARK_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(), "binary": T.BinaryType(),
    "string": T.StringType(), "timestamp": T.TimestampType(), "date": T.DateType(),
}


def read_dump_files(spark, paths: str | list[str], name_from_path=None) -> DataFrame:
    """Staged dump files (plain or gzip) as lines: (file_name, line_no, line bytes), ready for `statements`.

    Lines split on LF; the bytes of each line are kept exactly. A gzip file is one task, so stage very large dumps
    uncompressed or in shards. Line numbers come without a per-file task: rows of one file split keep their order,
    so a line's number is the lines of earlier splits of its file plus its position in its own split.
    `name_from_path` maps the file path column to the name reported (default: the path).
    """
    text = spark.read.option("lineSep", "\n").text(paths)
    rows = text.select(
        F.input_file_name().alias("path"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").cast("binary").alias("line"),
    )
    blocks = rows.groupBy("path", "block").agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("lines"))
    ordered = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "path", "block", "first_seq", F.coalesce(F.sum("lines").over(ordered), F.lit(0)).alias("before")
    )
    numbered = rows.join(offsets, ["path", "block"]).select(
        (name_from_path(F.col("path")) if name_from_path else F.col("path")).alias("file_name"),
        (F.col("before") + F.col("seq") - F.col("first_seq") + 1).alias("line_no"),
        "line",
    )
    return numbered
