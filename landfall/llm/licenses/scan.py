"""Look entire texts up among known licences, with built-in functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import with_non_inlined_column
from landfall.llm.frames import null_to_empty
from landfall.llm.licenses.catalog import load_known_licenses
from landfall.operators.joins import LookupTable

# A line that claims a copyright, after any comment marks. A line of a licence that merely begins
# with "copyright notice" or with the item "(c)" is none.
COPYRIGHT_LINE_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n©(]*+"
    r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*+\d{4}|all rights reserved[^\p{L}\p{N}\n]*+$).*+"
)

# Spellings that mean the same, as they read once case, spaces and punctuation are gone. The first
# three are rules: authorize/authorise, favour/favor, wilful/willful.
EQUIVALENT_SPELLINGS = {
    "z": "s",
    "our": "or",
    "ll": "l",
    "artefact": "artifact",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "dgement": "dgment",
    "https": "http",
    "licenc": "licens",
    "logue": "log",
    "offence": "offense",
    "practise": "practice",
    "programme": "program",
    "whilst": "while",
}

# A run of paragraphs is looked up if it begins and ends like a known text for this many characters.
EDGE_CHARS = 16


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Match each document (``doc_id``, ``text``) against ``known`` texts (``license_id``, ``text``).

    Texts are equal if they are so without copyright lines, case, white space and punctuation, and with
    ``EQUIVALENT_SPELLINGS``. A changed word makes another text. By default the built-in catalog is used.

    Returns ``doc_id``, ``digest`` (SHA-256 of the canonical text), ``license_id`` (the licence that the entire text
    is, or null), ``licenses`` (all that the text, or an entire line, paragraph or run of paragraphs, is) and
    ``n_copyright_lines``. A null text is empty, and an empty one matches nothing. Repeated rows give one row,
    and other columns are ignored. A text known under several ids gets the first in alphabetical order.
    Texts of any length are taken whole, and an empty table gives an empty result.
    """
    known = load_known_licenses(docs.sparkSession) if known is None else known
    known = known.select("license_id", _normalize_text("text").alias("lines")).filter(
        F.col("lines").rlike(r"[^\n]")
    )
    digests = LookupTable(
        known.groupBy(_digest("lines").alias("key")).agg(
            F.min("license_id").alias("found")
        )
    )

    claims = F.regexp_count(
        F.lower(null_to_empty("text")), F.lit(COPYRIGHT_LINE_PATTERN)
    ).cast("long")
    rows = docs.select("doc_id", "text", claims.alias("n_copyright_lines"))
    rows = with_non_inlined_column(rows, "lines", _normalize_text("text")).drop("text")
    rows = digests.join(
        with_non_inlined_column(rows, "key", _digest("lines")),
        ["key"],
        "left",
        spread="doc_id",
    )
    rows = rows.withColumnsRenamed({"key": "digest", "found": "license_id"})

    rows = (
        _explode_candidate_parts(rows, known)
        .withColumn("key", _digest("part"))
        .drop("part")
    )
    rows = digests.join(rows, ["key"], "left", spread="doc_id")
    found = F.array_union(
        F.collect_set("found"), F.array_compact(F.array("license_id"))
    )
    return (
        rows.groupBy("doc_id", "digest", "license_id", "n_copyright_lines")
        .agg(F.sort_array(found).alias("licenses"))
        .select("doc_id", "digest", "license_id", "licenses", "n_copyright_lines")
    )


def _explode_candidate_parts(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Replace ``lines`` by a row per ``part``: each line, each paragraph, and each run that may be a known text."""
    whole = known.select(_canonicalize_spelling(F.col("lines")).alias("whole"))
    openings = F.array(
        *(F.left("whole", F.lit(size + 1)) for size in range(EDGE_CHARS))
    )
    edges = whole.withColumn("opening", F.explode(openings)).groupBy("opening")
    edges = edges.agg(
        F.collect_set(F.right("whole", F.lit(EDGE_CHARS))).alias("endings"),
        F.max(F.length("whole")).alias("longest"),
    )

    rows = with_non_inlined_column(
        rows, "paragraphs", F.array_remove(F.split("lines", "\n\n+"), "")
    )
    parts = F.posexplode(F.concat("paragraphs", F.split("lines", "\n"))).alias(
        "at", "part"
    )
    opening = F.left(
        _canonicalize_spelling(F.left("part", F.lit(8 * EDGE_CHARS))), F.lit(EDGE_CHARS)
    )
    rows = rows.select("*", parts).withColumn(
        "opening", F.when(F.col("at") < F.size("paragraphs"), opening)
    )
    rows = LookupTable(edges).join(
        rows.drop("lines"), ["opening"], "left", spread="doc_id"
    )

    # A canonical character stands for at most two letters, each followed by at most one break.
    reach = 4 * F.col("longest")
    following = F.left(
        F.array_join(F.slice("paragraphs", F.col("at") + 1, reach), " "), reach
    )
    rows = rows.withColumn(
        "following", F.when(reach.isNotNull(), F.split(following, " "))
    ).drop("paragraphs")

    def run_up_to(paragraph: Column, at: Column) -> Column:
        ending = F.right(_canonicalize_spelling(paragraph), F.lit(EDGE_CHARS))
        may_end = F.exists(
            F.array(ending),
            lambda own: F.exists("endings", lambda known: known.endswith(own)),
        )
        return F.when(
            (at > 0) & may_end, F.array_join(F.slice("following", 1, at + 1), "")
        )

    runs = F.array_compact(F.transform("following", run_up_to))
    parts = F.coalesce(F.array_append(runs, F.col("part")), F.array("part"))
    return rows.withColumn("part", F.explode(parts)).drop(
        "at", "opening", "endings", "longest", "following"
    )


def _normalize_text(text: str) -> Column:
    """The lower-case letters, digits and line breaks outside copyright lines."""
    text = F.regexp_replace(F.lower(null_to_empty(text)), COPYRIGHT_LINE_PATTERN, "")
    return F.regexp_replace(
        F.replace(text, F.lit("&"), F.lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )


def _canonicalize_spelling(lines: Column) -> Column:
    replacements = {"\n": "", **EQUIVALENT_SPELLINGS}.items()
    return reduce(
        lambda text, pair: F.replace(text, *map(F.lit, pair)), replacements, lines
    )


def _digest(lines: str) -> Column:
    return F.sha2(_canonicalize_spelling(F.col(lines)), 256)
