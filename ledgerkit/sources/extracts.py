"""Raw delimited extracts stored as one row per line: (file_name, line_no, line bytes).

Per file, the encoding is the first of UTF-8, cp1251, KOI8-R and cp1252 that
decodes every line, and the separator the first of ``;``, ``,`` and tab that
splits the header, outside quoted text, into more than one field.  One
aggregate over all lines gives both, with each file's header.  That small table
is written, so the planner knows its size; then every line is joined with its
file's row and decoded and split once by Spark's own CSV parser.

Single-byte code pages are decoded by reading the bytes as ISO-8859-1 and
mapping the upper 128 characters onto the code page's characters; the tables
come from Python's codecs, not from hand-written lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.session import written

ENCODINGS = ("utf-8", "cp1251", "koi8-r", "cp1252")
DELIMITERS = (";", ",", "\t")
DEFAULT_DELIMITER = ","

_HIGH = bytes(range(0x80, 0x100))
_LATIN1_HIGH = _HIGH.decode("latin-1")


def _code_page(name: str) -> str:
    return _HIGH.decode(name, errors="replace")


def drop_name(file_name: Column) -> Column:
    """The folder part of a file name."""
    return F.regexp_extract(file_name, r"^(.*)/[^/]*$", 1)


def table_of(file_name: Column) -> Column:
    """Target table of an extract file: its base name without ``.csv``."""
    return F.regexp_replace(F.regexp_extract(file_name, r"([^/]*)$", 1), r"\.csv$", "")


def _files(lines: DataFrame) -> DataFrame:
    """(file_name, encoding, lines, head): each file's encoding, line count and decoded first line.

    cp1251 leaves only byte 0x98 undefined and KOI8-R defines every byte, so
    the encoding needs two facts per file: is every line valid UTF-8, and does
    any line hold 0x98.
    """
    bad_cp1251 = [b for b in range(0x80, 0x100) if _decodes_not(b, "cp1251")]
    holds_bad = F.lit(False)
    for b in bad_cp1251:
        holds_bad = holds_bad | F.expr(f"contains(line, X'{b:02X}')")
    agg = lines.groupBy("file_name").agg(
        F.bool_and(F.expr("is_valid_utf8(line)")).alias("_utf8"),
        F.bool_or(holds_bad).alias("_bad_cp1251"),
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_head"))
    enc = (F.when(F.col("_utf8"), F.lit("utf-8"))
            .when(~F.col("_bad_cp1251"), F.lit("cp1251"))
            .otherwise(F.lit("koi8-r")))
    return agg.withColumn("encoding", enc).select(
        "file_name", "encoding", "lines", decode(F.col("_head"), F.col("encoding")).alias("head"))


def file_encodings(lines: DataFrame) -> DataFrame:
    """(file_name, encoding, lines): the first encoding that decodes the whole file."""
    return _files(lines).select("file_name", "encoding", "lines")


def _decodes_not(byte: int, codec: str) -> bool:
    try:
        bytes([byte]).decode(codec)
        return False
    except UnicodeDecodeError:
        return True


def decode(line: Column, encoding: Column) -> Column:
    """Text of a line in the given encoding, one trailing carriage return dropped."""
    latin1 = F.decode(line, "ISO-8859-1")
    text = F.when(encoding == "utf-8", F.decode(line, "UTF-8"))
    for name in ENCODINGS[1:]:
        text = text.when(encoding == name, F.translate(latin1, _LATIN1_HIGH, _code_page(name)))
    return F.regexp_replace(text, r"\r\z", "")


def _unquoted(text: Column) -> Column:
    return F.regexp_replace(text, r'"[^"]*"', "")


def _with_dialect(files: DataFrame) -> DataFrame:
    """``files`` that have a first line, with its ``delimiter`` and number of ``columns``."""
    plain = _unquoted(F.col("head"))
    delim = F.lit(DEFAULT_DELIMITER)
    for d in reversed(DELIMITERS):
        delim = F.when(F.instr(plain, d) > 0, F.lit(d)).otherwise(delim)
    heads = files.where(F.col("head").isNotNull()).withColumn("delimiter", delim)
    cols = F.size(F.split(plain, F.when(F.col("delimiter") == "\t", F.lit("\t"))
                          .otherwise(F.concat(F.lit("\\"), F.col("delimiter"))), -1))
    return heads.withColumn("columns", cols.cast("int"))


def file_dialects(lines: DataFrame) -> DataFrame:
    """(file_name, delimiter, columns) from each file's header line."""
    return _with_dialect(_files(lines)).select("file_name", "delimiter", "columns")


def split_fields(text: Column, delimiter: Column, width: int) -> Column:
    """The line's fields under CSV quoting, as a struct of ``width`` strings.

    Spark's CSV parser takes its separator as a literal, so there is one
    parser per candidate separator; each line runs only the one its file uses.
    Project the struct into its own column before reading its fields (see
    ``with_fields``) so the parser runs once per line.
    """
    schema = ", ".join(f"f{i} string" for i in range(width))
    opts = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    parsed = None
    for d in DELIMITERS:
        p = F.from_csv(text, schema, {**opts, "sep": d})
        parsed = F.when(delimiter == d, p) if parsed is None else parsed.when(delimiter == d, p)
    return parsed


def with_fields(df: DataFrame, text: str, delimiter: str, width: int, out: str = "fields") -> DataFrame:
    """Add ``out``: the fields of ``text`` as an array, parsing each line once."""
    keep = [c for c in df.columns if c != text]
    parsed = df.select(*keep, split_fields(F.col(text), F.col(delimiter), width).alias("_csv"))
    return parsed.select(*keep, F.array(*[F.col(f"_csv.f{i}") for i in range(width)]).alias(out))


@dataclass
class ParsedExtracts:
    """All extract lines decoded and split once.

    ``headers``: one row per file with a header: the fields as read and, as
    ``names``, lower-cased.  ``data``: the other non-empty lines, with as many
    ``fields`` as the header has; empty fields are NULL.  ``table_name`` is the
    table that a file is meant for.
    """

    HEADERS = "file_name string, encoding string, delimiter string, headers array<string>, names array<string>, table_name string"
    DATA = "file_name string, line_no bigint, fields array<string>, names array<string>, table_name string"

    headers: DataFrame
    data: DataFrame

    def of_table(self, name: str) -> "ParsedExtracts":
        mine = F.col("table_name") == name
        return ParsedExtracts(self.headers.where(mine), self.data.where(mine))


def parse_extracts(lines: DataFrame) -> ParsedExtracts:
    """Decode and split every non-empty line, after one pass that finds each file's encoding and header."""
    heads = written(_with_dialect(_files(lines)).where("head != ''"), "extract-headers")
    width = int(heads.agg(F.max("columns")).first()[0] or 1)
    headers = with_fields(heads, "head", "delimiter", width, "headers").withColumn("headers", F.slice("headers", 1, F.col("columns")))
    headers = headers.select("file_name", "encoding", "delimiter", "headers",
                             F.transform("headers", lambda h: F.lower(F.coalesce(h, F.lit("")))).alias("names"),
                             table_of(F.col("file_name")).alias("table_name"))
    rest = lines.where(F.col("line_no") > 1).join(headers, "file_name").select(
        "file_name", "line_no", "names", "delimiter", "table_name", decode(F.col("line"), F.col("encoding")).alias("text"))
    split = with_fields(rest.where("text != ''"), "text", "delimiter", width)
    fields = F.transform(F.slice("fields", 1, F.size("names")), lambda v: F.nullif(v, F.lit("")))
    return ParsedExtracts(headers, split.select("file_name", "line_no", fields.alias("fields"), "names", "table_name"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line split into fields, with its file's header names."""
    return parse_extracts(lines).data


def field(names: Column, fields: Column, name: str) -> Column:
    """The value of column ``name`` (matched by lower-cased header), NULL if absent."""
    pos = F.array_position(names, F.lit(name))
    return F.when(pos > 0, F.element_at(fields, pos.cast("int")))


def scan_long(parsed: DataFrame) -> DataFrame:
    """(file_name, line_no, column_name, value): one row per data line and header column."""
    cells = F.transform(F.sequence(F.lit(1), F.size("names")),
                        lambda i: F.struct(F.element_at("names", i).alias("column_name"),
                                           F.element_at("fields", i).alias("value")))
    return parsed.select("file_name", "line_no", F.inline(cells))


def header_names(lines: DataFrame) -> DataFrame:
    """(file_name, position, header, column_name) of each file's header line."""
    return parse_extracts(lines).headers.select("file_name", F.posexplode("headers").alias("pos", "header")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("position"),
        F.coalesce("header", F.lit("")).alias("header"), F.lower(F.coalesce("header", F.lit(""))).alias("column_name"))
