"""Expressions for a blocked Bloom filter that stores all bits of a value in one 64-bit word."""

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two bytes of storage and six bits set per value give a false positive rate of about 0.4%.
_VALUES_PER_WORD = 4
_BITS_PER_VALUE = 6


def required_words(num_values: int) -> int:
    """Return the number of words needed for a filter of ``num_values`` distinct values."""
    return max(1, math.ceil(num_values / _VALUES_PER_WORD))


def word_index(column: Column | str, num_words: int) -> Column:
    """Return the index of the word that stores a value's bits."""
    return F.pmod(F.xxhash64(column), F.lit(num_words))


def bit_mask(column: Column | str) -> Column:
    """Build a value's bit mask by splitting a second hash into six-bit positions in the word."""
    digest = F.xxhash64(F.lit("bits"), column)
    positions = (
        F.shiftright(digest, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_VALUE)
    )
    one = F.lit(1).cast("bigint")
    masks = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def might_contain(word: Column | str, column: Column | str) -> Column:
    """Check whether all of a value's bits are set in ``word``. A null word is treated as empty."""
    return bit_mask(column).bitwiseAND(F.bitwise_not(F.zeroifnull(word))) == 0
