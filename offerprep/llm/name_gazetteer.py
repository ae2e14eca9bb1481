"""Learn a gazetteer of names and their contexts from the corpus (after Collins and Singer 1999).

Static lists miss most names, and many names appear without a context cue. However, a word that starts
or ends a name in one mention tends to do so in others. A candidate's first and last words therefore
vote according to how the other labelers voted on their other mentions. The surrounding words vote the
same way, based on the spelling of other candidates in that context, which generalises from common
names to those seen only once. The gazetteer grows with the corpus, so it is looked up with a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerprep.llm.pii_labelers import (
    LABELERS,
    vote_feature,
    vote_on_counter_cues,
    vote_on_cues,
    vote_on_end,
    vote_on_start,
)
from offerprep.operators.joins import skew_join
from offerprep.operators.tuning import broadcast_if_small
from offerprep.storage.folders import materialize

# Prior accuracy of the vote for each ``name_words`` role. These are appended after those of ``LABELERS``.
LEARNED_ACCURACIES = (0.85, 0.85, 0.85, 0.85)

# For each role, the labelers that inspect the same words. Their votes are excluded when learning that role.
_EXCLUDED_LABELERS = [
    [vote_on_start],
    [vote_on_end],
    *[[vote_on_cues, vote_on_counter_cues]] * 2,
]
_MIN_MENTIONS = 2
_MIN_NAME_SHARE = 0.2


def with_learned_votes(candidates: DataFrame) -> DataFrame:
    """Append four learned votes and their features to ``candidates``. Input must be materialized with a ``row_id``.

    A word votes 1 if at least two of its other mentions, and at least a fifth of them, are positive
    (look like names) and fewer than half as many are negative. It votes -1 if at least two are negative
    and positives do not outnumber them. Mentions with identical contexts are deduplicated, so copies
    of a text do not reinforce each other. All four votes abstain on other kinds of candidates.
    """
    mentions = _extract_mentions(
        candidates.filter("array_contains(candidates.kind, 'name')")
    )
    word_mentions = mentions.filter("word IS NOT NULL")
    other_count = F.col("mentions") - 1
    positives = F.expr("names - int(lean > 0)")
    negatives = F.expr("things - int(lean < 0)")
    is_name = (
        (positives >= _MIN_MENTIONS)
        & (positives >= _MIN_NAME_SHARE * other_count)
        & (positives > 2 * negatives)
    )
    vote = (
        F.when(is_name, 1)
        .when((negatives >= _MIN_MENTIONS) & (negatives >= positives), -1)
        .otherwise(0)
    )

    with_counts = skew_join(
        word_mentions, _build_gazetteer(word_mentions), ["role", "word"], "left"
    )
    votes = with_counts.select("row_id", "place", "role", vote.alias("vote")).union(
        mentions.filter("word IS NULL").select("row_id", "place", "role", F.lit(0))
    )
    sorted_votes = F.expr(
        "sort_array(collect_list(struct(place, role, tinyint(vote) AS vote))).vote AS learned"
    )
    learned_votes = materialize(
        votes.groupBy("row_id")
        .agg(sorted_votes)
        .filter("exists(learned, vote -> vote != 0)")
    )
    joined = candidates.join(broadcast_if_small(learned_votes), "row_id", "left")
    return joined.withColumn(
        "candidates", F.transform("candidates", _append_learned_votes)
    ).drop("row_id", "learned")


def _extract_mentions(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate and role. ``lean`` combines the votes of the labelers not excluded for that role."""
    spans = candidates.select(
        "row_id", F.posexplode("candidates").alias("place", "span")
    )
    words = spans.select("*", F.posexplode("span.name_words").alias("role", "word"))
    excluded_indices = F.lit(
        [list(map(list(LABELERS).index, labelers)) for labelers in _EXCLUDED_LABELERS]
    )[F.col("role")]
    votes = F.filter(
        "span.votes",
        lambda _, labeler_index: ~F.array_contains(excluded_indices, labeler_index),
    )
    combined_vote = F.when(F.array_min(votes) < 0, -1).otherwise(F.array_max(votes))
    return words.select(
        "row_id",
        "place",
        "role",
        "word",
        combined_vote.alias("lean"),
        F.xxhash64("span.features").alias("context"),
    )


def _build_gazetteer(mentions: DataFrame) -> DataFrame:
    mention_counts = (
        mentions.select("role", "word", "lean", "context")
        .distinct()
        .groupBy("role", "word")
        .agg(
            F.expr("count(*) AS mentions"),
            F.expr("count_if(lean > 0) AS names"),
            F.expr("count_if(lean < 0) AS things"),
        )
    )
    return mention_counts.filter(F.greatest("names", "things") >= _MIN_MENTIONS)


def _append_learned_votes(span: Column, place: Column) -> Column:
    num_roles = len(_EXCLUDED_LABELERS)
    votes = [
        F.zeroifnull(F.get("learned", num_roles * place + role)).cast("tinyint")
        for role in range(num_roles)
    ]
    features = [
        F.when(vote == value, vote_feature("name", labeler_index, value))
        for labeler_index, vote in enumerate(votes, start=len(LABELERS))
        for value in (-1, 1)
    ]
    return span.withField("votes", F.concat(span["votes"], F.array(*votes))).withField(
        "features", F.concat(span["features"], F.array_compact(F.array(*features)))
    )
