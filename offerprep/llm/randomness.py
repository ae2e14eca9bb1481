"""A battery of tests of whether a string was drawn at random from an alphabet, in DataFrame functions."""

import re
from math import pi, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerprep.llm.documents import bind_once, total
from offerprep.operators.tuning import pushdown_barrier

# The alphabets of the usual encodings, smallest first, each in the order of its digits' values.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "letters": ascii_lowercase,
    "upper_letters": ascii_uppercase,
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
    "printable": "".join(map(chr, range(ord("!"), ord("~") + 1))),
}
# Hexadecimal digits in groups, as in a UUID. The dashes carry nothing.
_DASHED_HEX = r"^[0-9A-Fa-f]{4,}+(?:-[0-9A-Fa-f]{4,}+)++$"

_CLASSES = ("[A-Z]", "[a-z]", "[^A-Za-z]")
# Letters of one case are all of one class. These stand in for the three: vowels, common and rare consonants.
_LETTER_CLASSES = {"A": "aeiou", "a": "cdhlnrst", "0": "bfgjkmpqvwxyz"}
# So are digits. Dates, amounts and padded counters have too many of the first two.
_DIGIT_CLASSES = {"A": "01", "a": "2345", "0": "6789"}
# Letter pairs that are common in English, German, French or Spanish: a fifth of all pairs.
_COMMON_PAIRS = """
    ab ac ad ai al am an ar as at au be bl ca ce ch ci co ct da de di do ea eb ec ed ee eg eh ei el em en er es et eu
    ev fe fi fo ge ha he hi ho ht ia ic id ie ig il im in io ir is it iv ke la ld le li ll lo ly ma me mi mo mp na nc
    nd ne ng ni no ns nt of oi ol om on or os ot ou ow pa pe pl po pr qu ra re ri ro rs rt ry sc se sh si so ss st su
    ta te th ti to tr ts tu ue ui ul un ur us ut ve vi wa we wh wi ze zu
""".split()
# P-values are rounded up to powers of 2^(1/8), down to 2^-64, so a family's histogram has 513 bins at most.
_LEVELS_PER_HALVING = 8
_HALVINGS = 64


def with_p_values(strings: DataFrame) -> DataFrame:
    """Add the ``encoding`` of each ``value``, and how likely a random string is to look as regular: ``p_value``.

    The encoding is the smallest that has all the value's characters, less the dashes between groups
    of hexadecimal digits. Only values with more than printable ASCII fit none, and are left out.
    ``bits`` is what a random one would hold. Four tests are combined by Fisher's method, and also given singly:

    p_symbols: chi-squared over the alphabet, which notices repeated characters.
    p_classes: chi-squared over upper case, lower case and the rest, which has power on short strings.
    p_runs: the number of runs of those classes; words and identifiers have too few.
    p_serial: the correlation of each character's value with the next one's, high in sequences.

    For letters of one case, the classes are vowels, common and rare consonants, and p_runs judges
    the number of common letter pairs, of which words have too many. Digits are classed by size.
    """
    written = F.col("value")
    value = F.col("symbols")
    alphabet = F.col("code.alphabet")
    undashed = F.when(
        written.rlike(_DASHED_HEX), F.replace(written, F.lit("-"))
    ).otherwise(written)

    def code(name: str, letters: str) -> Column:
        described = F.struct(
            F.lit(name).alias("name"), F.lit(letters).alias("alphabet")
        )
        return F.when(value.rlike(f"^[{re.escape(letters)}]+$"), described)

    smallest = pushdown_barrier(
        F.coalesce(*[code(*encoding) for encoding in ENCODINGS.items()])
    )
    with_symbols = strings.withColumn("symbols", pushdown_barrier(undashed))
    coded = with_symbols.withColumn("code", smallest).filter("code IS NOT NULL")
    tests = {
        "p_symbols": _symbol_test,
        "p_classes": _class_test,
        "p_runs": _runs_test,
        "p_serial": _serial_test,
    }
    results = F.struct(
        *[test(value, alphabet).alias(name) for name, test in tests.items()]
    )
    bits = (F.length(value) * F.log2(F.length(alphabet))).alias("bits")
    tested = coded.select(
        *strings.columns,
        F.col("code.name").alias("encoding"),
        bits,
        F.inline(F.array(results)),
    )
    # Twice this sum is chi-squared with eight degrees of freedom, whose tail has a closed form.
    surprise = -sum(F.log(name) for name in tests)
    return tested.withColumn(
        "p_value",
        bind_once(surprise, lambda x: F.exp(-x) * (1 + x + x**2 / 2 + x**3 / 6)),
    )


def filter_likely_random(tested: DataFrame, false_discovery_rate: float) -> DataFrame:
    """The tested strings that may well be random.

    To clear a string as regular is a discovery, and to clear a random one a false discovery. The
    Benjamini-Hochberg procedure bounds their share among the distinct strings of each family: one
    encoding and one doubling of length. Long strings, which give strong evidence, thus never
    loosen the limit for short ones.
    """
    family = ["encoding", "length_band"]
    level = F.least(
        F.floor(-F.log2("p_value") * _LEVELS_PER_HALVING),
        F.lit(_HALVINGS * _LEVELS_PER_HALVING),
    )
    graded = tested.withColumns(
        {"length_band": F.floor(F.log2(F.length("value"))), "level": level}
    )
    histogram = graded.groupBy(*family, "level").agg(
        F.count_distinct(F.xxhash64("value")).alias("strings")
    )
    whole = Window.partitionBy(*family)
    rank_share = F.sum("strings").over(whole.orderBy(F.desc("level"))) / F.sum(
        "strings"
    ).over(whole)
    ranked = histogram.withColumn("limit", false_discovery_rate * rank_share)
    passing = ranked.filter(
        F.pow(2.0, -F.col("level") / _LEVELS_PER_HALVING) <= F.col("limit")
    )
    cuts = passing.groupBy(*family).agg(F.expr("min(level) AS cleared_from"))
    # At most one row for each encoding and each of 31 length bands.
    compared = graded.join(F.broadcast(cuts), family, "left")
    return compared.filter("cleared_from IS NULL OR level < cleared_from").select(
        *tested.columns
    )


def _symbol_test(value: Column, alphabet: Column) -> Column:
    length = F.length(value)
    symbols = F.length(alphabet)
    counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: length - F.length(F.replace(value, symbol)),
    )
    squares = total(F.transform(counts, lambda count: count.cast("long") * count))
    return _chi_squared_tail(squares / length * symbols - length, symbols - 1)


def _class_test(value: Column, alphabet: Column) -> Column:
    seen, expected = (
        _class_shares(_substitute_classes(text, alphabet)) for text in (value, alphabet)
    )
    terms = [
        F.zeroifnull(F.try_divide((share - due) ** 2, due))
        for share, due in zip(seen, expected)
    ]
    return _chi_squared_tail(
        F.length(value) * sum(terms), sum(F.signum(due) for due in expected) - 1
    )


def _runs_test(value: Column, alphabet: Column) -> Column:
    shares = _class_shares(_substitute_classes(alphabet, alphabet))
    pairs = F.length(value) - 1
    two_alike = sum(share**2 for share in shares)
    three_alike = sum(share**3 for share in shares)
    changes = (
        F.regexp_count(
            _substitute_classes(value, alphabet),
            F.lit("|".join(f"{one}+" for one in _CLASSES)),
        )
        - 1
    )

    def score(alike: Column) -> Column:
        variance = pairs * alike * (1 - alike) + 2 * (pairs - 1) * (
            three_alike - alike**2
        )
        return F.try_divide(changes - pairs * (1 - alike), F.sqrt(variance))

    return F.when(_is_one_case(alphabet), _pair_test(value)).otherwise(
        2 * _normal_tail(F.abs(bind_once(two_alike, score)))
    )


def _pair_test(value: Column) -> Column:
    symbols = len(ascii_lowercase)
    pairs = F.length(value) - 1
    share = len(_COMMON_PAIRS) / symbols**2
    two_in_a_row = (
        sum(one[1] == other[0] for one in _COMMON_PAIRS for other in _COMMON_PAIRS)
        / symbols**3
    )
    expected = pairs * share
    variance = pairs * share * (1 - share) + 2 * (pairs - 1) * (two_in_a_row - share**2)
    seen = F.regexp_count(F.lower(value), F.lit(f"(?={'|'.join(_COMMON_PAIRS)})."))
    # The power of two thirds takes the skew out of a small count.
    return _normal_tail(
        1.5 * ((seen / expected) ** (2 / 3) - 1) * expected / F.sqrt(variance)
    )


def _serial_test(value: Column, alphabet: Column) -> Column:
    symbols = F.length(alphabet)
    pairs = F.length(value) - 1

    def centred(content: Column, place: Column) -> Column:
        """Twice the distance from the alphabet's middle, which is a whole number."""
        return (
            2 * F.position(F.substring(content, place, 1).cast("string"), alphabet)
            - symbols
            - 1
        )

    def score(content: Column) -> Column:
        def add(so_far: Column, at: Column) -> Column:
            one = centred(content, at)
            other = centred(content, at + 1)
            # Counting goes on from 9 to 0, so digits are correlated as points on a circle.
            on_circle = F.when(
                alphabet == digits, sqrt(2) * F.cos((one - other) * pi / symbols)
            )
            return so_far + on_circle.otherwise(3 * one * other / (symbols**2 - 1))

        return F.try_divide(
            F.aggregate(F.sequence(F.lit(1), pairs), F.lit(0.0), add), F.sqrt(pairs)
        )

    # Unlike characters, bytes are found without reading all those before them.
    return 2 * _normal_tail(F.abs(bind_once(value.cast("binary"), score)))


def _is_one_case(alphabet: Column) -> Column:
    return alphabet.isin(ascii_lowercase, ascii_uppercase)


def _substitute_classes(text: Column, alphabet: Column) -> Column:
    """The text, or where its alphabet has only one class, a member of each character's substitute class."""

    def substituted(classes: dict[str, str]) -> Column:
        signs = "".join(sign * len(members) for sign, members in classes.items())
        return F.translate(F.lower(text), "".join(classes.values()), signs)

    one_case = F.when(_is_one_case(alphabet), substituted(_LETTER_CLASSES))
    return one_case.when(alphabet == digits, substituted(_DIGIT_CLASSES)).otherwise(
        text
    )


def _class_shares(text: Column) -> list[Column]:
    return [
        1 - F.length(F.regexp_replace(text, f"{one}+", "")) / F.length(text)
        for one in _CLASSES
    ]


def _chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """By the cube-root approximation of Wilson and Hilferty (1931)."""
    return _normal_tail(
        bind_once(
            freedom,
            lambda k: (F.cbrt(statistic / k) - 1 + 2 / (9 * k)) / F.sqrt(2 / (9 * k)),
        )
    )


def _normal_tail(score: Column) -> Column:
    """By the logistic approximation of Bowling et al. (2009), which errs by less than 0.0002."""
    bounded = F.greatest(F.least(score, F.lit(8.0)), F.lit(-8.0))
    return bind_once(bounded, lambda z: 1 / (1 + F.exp(0.07056 * z**3 + 1.5976 * z)))
