"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often it has them.  For each sample, every
word draws gamma-distributed numbers from its hash, which turn its weight into a
value; the word with the smallest value is the sample.  Two texts share a sample with
a probability that equals their generalised Jaccard similarity: the sum of smaller
weights over the sum of larger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The standard error of a likeness is at most half of one over the square root of this, 0.0625.
SAMPLES = 64
WHITE_SPACE = " \t\n\x0b\f\r"


def _word_runs(text: Column) -> Column:
    """The words of a text in order, each with its repeats as one string: ``a a a``, ``b``."""
    plain = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    ordered = F.array_join(F.sort_array(F.split(plain, r"[\x20\x09-\x0D]+")), " ")
    return F.regexp_extract_all(ordered, F.lit(r"([^ ]+)(?: \1(?= |$))*+"), F.lit(0))


def _uniform(bits: Column, start: int, width: int) -> Column:
    """A number between 0 and 1, neither included, from some bits of a hash."""
    part = F.shiftrightunsigned(bits, start).bitwiseAND(F.lit((1 << width) - 1))
    return (part + 0.5) / float(1 << width)


def _sample_value(number: int) -> Column:
    """The logarithm of what a term (``term, log_weight``) bids in a sample; the smallest bid is drawn.

    ``step`` and ``drawn`` follow a gamma distribution of shape 2.  The weight is
    rounded down on a grid of random steps, so that a term whose weight differs
    little between two texts mostly bids the same in both.
    """
    first, second = F.xxhash64("term", F.lit(2 * number)), F.xxhash64("term", F.lit(2 * number + 1))
    step = -F.log(_uniform(first, 0, 20) * _uniform(first, 20, 20))
    shift = _uniform(first, 40, 24)
    drawn = -F.log(_uniform(second, 0, 32) * _uniform(second, 32, 32))
    return F.log(drawn) - step * (F.floor(F.col("log_weight") / step + shift) - shift + 1)


def signatures(terms: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """One ``signature`` of ``samples`` numbers for all terms that agree in the other columns.

    ``terms`` holds ``term`` (a 64-bit hash) and ``weight`` (above 0).  A term
    that repeats counts with its greatest weight at most, never as a sum.
    """
    keys = [c for c in terms.columns if c not in ("term", "weight")]
    weighted = terms.select(*keys, "term", F.log("weight").alias("log_weight"))
    smallest = weighted.groupBy(*keys).agg(*[F.min(_sample_value(i)).alias(f"s{i}") for i in range(samples)])
    # A bid names its term and rounded weight, so half the bits of its hash will do.
    numbers = [F.shiftright(F.xxhash64(f"s{i}"), 32).cast("int") for i in range(samples)]
    return smallest.select(*keys, F.array(*numbers).alias("signature"))


def fingerprints(texts: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Replace ``text`` by its ``signature``, an array of ``samples`` numbers.

    All other columns identify a row and stay; rows that are alike in them and
    in the text count as one.  Equal texts have equal signatures.  Texts
    without words, and null ones, share a signature that no other text has.
    """
    keys = [c for c in texts.columns if c != "text"]
    runs = texts.select(*keys, F.explode_outer(_word_runs(F.col("text"))).alias("_run"))
    word = F.substring_index("_run", " ", 1)
    # A text without words has one row of nulls, which hash like no word.
    repeats = F.coalesce((F.length("_run") + 1) / (F.length(word) + 1), F.lit(1.0))
    return signatures(runs.select(*keys, F.xxhash64(word).alias("term"), repeats.alias("weight")), samples)


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity of two signatures, 0 to 1."""
    same = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda equal: equal)
    return F.size(same) / F.size(a)


def as_text(signature: Column) -> Column:
    """A signature as hexadecimal text."""
    low_bits = F.lit((1 << 32) - 1)
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.lower(F.hex(x.cast("long").bitwiseAND(low_bits))), 8, "0")), "")
