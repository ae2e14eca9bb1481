"""Secrets in texts, with DataFrame functions alone: known forms, and strings that look random."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerprep.llm.documents import bind_once, document_id, row_id, sanitized_text
from offerprep.llm.randomness import filter_likely_random, with_p_values
from offerprep.storage.folders import materialize

# The known forms: a value assigned to a telling name, a cloud access key, a long hexadecimal number.
BASE_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6
KINDS = (*BASE_PATTERNS, "random")
# A string that cannot hold this much is too easily guessed to be a key. It takes 20 decimal digits.
MIN_KEY_BITS = 64


def find_secrets(
    docs: DataFrame, min_length: int = 16, false_discovery_rate: float = 0.02
) -> DataFrame:
    """Each row's ``doc_id`` and ``spans``: ``kind``, ``start``, ``end`` and ``base``, by start and then kind.

    Offsets count code points from 0, and the end is exclusive. A null or empty text has no spans.
    Base spans are the leftmost matches of each known form that do not overlap each other.

    Any other run of at least ``min_length`` printable ASCII characters that can hold ``MIN_KEY_BITS``
    is reported as ``random`` unless the test battery clears it. Of the strings cleared, about
    ``false_discovery_rate`` at most are random after all. Below 16 characters, the battery has too
    little power to clear ordinary words.

    Long texts are scanned whole, repeated rows get the same spans, an empty table gives an empty
    one, and further columns may have any name.
    """
    # Runs are tried with and without signs, so that a key is also found behind a prefix or in a path.
    runs = [
        f"(?<![{letters}])[{letters}]{{{min_length},}}"
        for letters in ("A-Za-z0-9+/_-", "A-Za-z0-9")
    ]
    # Runs with some other sign inside are taken from one space to the next, as passwords are written.
    runs.append(f"(?<![!-~])(?=[!-~]{{{min_length}}})[!-~][A-Za-z0-9+/_-]*+[!-~]{{2,}}")
    finders = [*BASE_PATTERNS.items(), *[("random", pattern) for pattern in runs]]
    found = bind_once(
        sanitized_text(),
        lambda text: F.array(*[_extract_matches(text, *finder) for finder in finders]),
    )
    scanned = materialize(docs.select(row_id(), document_id(), found.alias("found")))

    matches = scanned.selectExpr(
        "row_id", "posexplode(found) AS (finder, matches)"
    ).selectExpr("row_id", "finder", "posexplode(matches) AS (place, match)")
    end = F.sum("match.advance").over(
        Window.partitionBy("row_id", "finder").orderBy("place")
    )
    located = matches.select(
        "row_id", "finder", "match.kind", "match.value", end.alias("end")
    )

    assigned = F.regexp_extract("value", BASE_PATTERNS["assign"], 2)
    is_base = F.col("finder") < len(BASE_PATTERNS)
    known = located.filter(
        is_base
        & ((F.col("kind") != "assign") | (F.length(assigned) >= MIN_ASSIGNED_LENGTH))
    )
    proposed = _strip_punctuation(located.filter(~is_base)).filter(
        F.length("value") >= min_length
    )
    tested = materialize(with_p_values(proposed).filter(F.col("bits") >= MIN_KEY_BITS))
    spans = known.unionByName(
        filter_likely_random(tested, false_discovery_rate).select(*known.columns)
    )
    spans = spans.withColumns(
        {"start": F.col("end") - F.length("value"), "base": is_base}
    )

    widest_first = Window.partitionBy("row_id").orderBy(
        "start", F.desc("end"), "finder"
    )
    covered_to = F.max("end").over(
        widest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    listed = (
        spans.withColumn("covered_to", F.zeroifnull(covered_to))
        .filter("base OR end > covered_to")
        .groupBy("row_id")
        .agg(
            F.expr(
                "sort_array(collect_list((start, finder, (kind, start, end, base) AS span))).span AS spans"
            )
        )
    )
    return scanned.join(listed, "row_id", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def _strip_punctuation(runs: DataFrame) -> DataFrame:
    """Take a sentence's last sign and then the quotes around a value off each run, and move its ``end`` to match."""
    bare = runs.withColumn("bare", F.regexp_replace("value", r"[.,;]\z", ""))
    text = F.col("bare")
    last = F.right("bare", F.lit(1))
    is_opened = text.startswith(last) | text.contains(F.concat(F.lit("="), last))
    is_quoted = last.isin('"', "'") & (
        is_opened | text.contains(F.concat(F.lit(":"), last))
    )
    length = F.length(text) - is_quoted.cast("int")
    opening = (is_quoted & text.startswith(last)).cast("int")
    return bare.withColumns(
        {
            "end": F.col("end") - F.length("value") + length,
            "value": F.substr(text, opening + 1, length - opening),
        }
    ).drop("bare")


def _extract_matches(text: Column, kind: str, pattern: str) -> Column:
    """Each match with its ``advance``: how far its end lies beyond that of the match before."""

    def describe(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, place: F.struct(
                F.lit(kind).alias("kind"),
                value.alias("value"),
                (F.length(gaps[place]) + F.length(value)).alias("advance"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        return bind_once(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: describe(values, gaps),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)
