"""Document fingerprints by winnowing, in Spark's own functions.

Every run of ``GRAM`` words is hashed. Of each ``WINDOW`` hashes in a row the smallest is
chosen, the rightmost of equal ones. So texts that share GRAM + WINDOW - 1 words in a row
(ten here) always share a chosen hash, and none comes from fewer than GRAM shared words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM, WINDOW = 3, 8
#: A chosen gram is one number: 40 bits of hash, then 24 bits that fall as the position grows.
_PLACE = (1 << 24) - 1


def with_chosen_grams(docs: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the chosen grams of the column ``text`` in order, as packed numbers.

    Words lie between ASCII white space. A text of fewer than GRAM words is one gram; one with
    fewer grams than a window has its smallest chosen. Null and empty texts have none. Positions
    count modulo 2^24 words.
    """
    free = max(map(len, docs.columns)) * "_"  # no column has a name as long as these two
    step = f"{free}_{out}"  # each step is a column of its own, so that Spark evaluates it once per row
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    col = F.col(step)
    first = lambda s: F.slice(col, F.lit(1), F.greatest(F.size(col) - s, F.least(F.size(col), F.lit(1))))
    docs = docs.withColumn(step, F.transform(words, lambda w: F.xxhash64(w)))
    docs = docs.withColumn(step, F.transform(
        first(GRAM - 1), lambda a, i: F.xxhash64(a, *(F.get(col, i + j) for j in range(1, GRAM)))
        .bitwiseAND(F.lit(~_PLACE)).bitwiseOR(F.lit(_PLACE) - i.bitwiseAND(F.lit(_PLACE)))))
    few = f"{free}_few_{out}"
    docs = docs.withColumn(few, F.when(F.size(col).between(1, WINDOW - 1), F.array(F.array_min(col))))
    size = 1
    while size < WINDOW:
        # The smallest of twice as many hashes; ``least`` skips what lies behind the end.
        more = min(size, WINDOW - size)
        docs = docs.withColumn(step, F.transform(first(more), lambda a, i: F.least(a, F.get(col, i + more))))
        size += more
    return docs.withColumn(out, F.coalesce(few, F.array_distinct(step))).drop(step, few)


def fingerprint(chosen: Column) -> Column:
    """Readable form: ``position:hash`` for each chosen gram."""
    return F.concat_ws(" ", F.transform(chosen, lambda g: F.concat(
        (F.lit(_PLACE) - g.bitwiseAND(F.lit(_PLACE))).cast("string"), F.lit(":"), F.hex(F.shiftrightunsigned(g, 24)))))


def hashes(chosen: Column) -> Column:
    return F.array_distinct(F.transform(chosen, lambda g: F.shiftright(g, 24)))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two sets of hashes, 0 to 1; two empty sets are alike."""
    both = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - both
    return F.when(total == 0, 1.0).otherwise(both / total)
