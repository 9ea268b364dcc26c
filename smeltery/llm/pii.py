"""Replacing personal data by surrogates that read like the real thing, with built-in functions.

An entity gets the same surrogate wherever and however it is spelled, so references within and
across documents still hold. Surrogates are drawn from a keyed hash, keep the kind, format, script
and gender of what they replace, and are checked over the whole corpus: no two entities share one,
and none is a value that really occurs. Given names are the exception to the last rule, since they
change places within their list.

Only the documents that hold personal data are shuffled.
"""

import hmac
from collections.abc import Callable
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.expressions import let
from smeltery.llm.pii_kinds import (
    GIVEN_NAMES,
    KINDS,
    NAME_PATTERN,
    SURNAME,
    TITLES,
    WORD_CHARACTERS,
    PiiKind,
)
from smeltery.llm.steps import written
from smeltery.operators.joins import lookup_join
from smeltery.operators.sets import union_all
from smeltery.operators.skew import ensure_parallelism

GIVEN_NAME = "given_name"

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
# A plain lower-case word can start no mention. Saying so first spares trying every kind on it.
_START_BOUNDARY = f"(?<![a-z])(?![a-z]*+ )(?<![{WORD_CHARACTERS}_])"
_END_BOUNDARY = f"(?![{WORD_CHARACTERS}_])"
_KINDS_PATTERN = "|".join(f"(?:{kind.context})(?:{kind.pattern})" for kind in KINDS)
_GIVEN_NAME_PATTERN = rf"(?=\p{{Lu}})(?:{'|'.join(_ALL_GIVEN_NAMES)})"
_TITLE_PATTERN = rf"(?=\p{{Lu}})(?:{'|'.join(TITLES)})\.?"
_ANY_PII_PATTERN = f"{_START_BOUNDARY}(?:{_KINDS_PATTERN}|{_GIVEN_NAME_PATTERN}|{_TITLE_PATTERN} {NAME_PATTERN}){_END_BOUNDARY}"
_FULL_NAME_PATTERN = f"{_START_BOUNDARY}(?:{_TITLE_PATTERN}|{_GIVEN_NAME_PATTERN})((?: {NAME_PATTERN})(?:[ -]{NAME_PATTERN}){{0,2}}){_END_BOUNDARY}"

_ENTITY_KEY = ["kind", "value"]
_ATTEMPTS_PER_LENGTH = 6


def replace_pii(docs: DataFrame, secret: str) -> DataFrame:
    """Rewrite every mention of personal data in ``docs``.

    The kinds are those of :mod:`pii_kinds`. A surname is known by following a title or a listed
    given name, and is then replaced throughout its document.

    Args:
        secret: decides the surrogates. Whoever has it, or can read the query's plan, can test
            guesses at the originals.

    Returns:
        Per row: ``doc_id``, the new ``text``, and ``entities``: the ``kind``, ``start`` (from 0)
        and ``length``, in code points, of each surrogate in it. A text without personal data, null
        and empty ones included, comes back as it was. Texts are searched in full. Repeated rows
        are rewritten alike, and a null id is passed on.
        Other columns are ignored, and no rows give no rows.
    """
    key = hmac.digest(secret.encode(), b"surrogates", "sha256")
    texts = ensure_parallelism(docs.select("doc_id", "text"))
    is_affected = F.coalesce(F.col("text").rlike(_ANY_PII_PATTERN), F.lit(False))
    affected = written(_split_at_mentions(texts.filter(is_affected)))
    mentions = written(_explode_mentions(affected))
    entities = (
        mentions.filter(F.col("kind") != GIVEN_NAME).select(*_ENTITY_KEY).distinct()
    )
    surrogates = _assign_surrogates(written(entities), key)

    spelled = _dispatch_by_kind(
        lambda kind: kind.spell(F.col("surrogate"), F.col("mention"))
    )
    replacement = F.coalesce(spelled, _given_name_mapping(key)[F.col("mention")])
    rewritten = _reassemble(
        affected,
        lookup_join(mentions, surrogates, _ENTITY_KEY).withColumn(
            "replacement", replacement
        ),
    )
    return rewritten.unionByName(
        texts.filter(~is_affected).withColumn("entities", F.array())
    )


def _split_at_mentions(texts: DataFrame) -> DataFrame:
    """Each text as its ``mentions`` and the ``gaps`` around them, under a ``row`` number."""
    name_parts = F.array_join(
        F.regexp_extract_all("text", F.lit(_FULL_NAME_PATTERN)), ""
    )
    names = F.array_distinct(F.regexp_extract_all(name_parts, F.lit(NAME_PATTERN), 0))
    anything = F.concat_ws(
        "|", F.lit(_KINDS_PATTERN), F.lit(_GIVEN_NAME_PATTERN), names
    )
    pattern = F.concat(
        F.lit(f"{_START_BOUNDARY}(?:"), anything, F.lit(f"){_END_BOUNDARY}")
    )
    return texts.withColumn("pattern", pattern).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.regexp_extract_all("text", F.col("pattern"), 0).alias("mentions"),
        F.split("text", F.col("pattern")).alias("gaps"),
    )


def _explode_mentions(affected: DataFrame) -> DataFrame:
    """Per mention its ``place`` in its ``row``, the size of the ``gap`` before, and its entity."""
    mention = F.col("mention")
    kind = F.coalesce(
        *(
            F.when(mention.rlike(rf"\A(?:{kind.pattern})\z"), kind.name)
            for kind in KINDS
        ),
        F.when(mention.isin(_ALL_GIVEN_NAMES), GIVEN_NAME).otherwise(SURNAME.name),
    )

    def located(found: Column, place: Column) -> Column:
        gap = F.length(F.col("gaps")[place])
        return F.struct(place.alias("place"), found.alias("mention"), gap.alias("gap"))

    return (
        affected.select("row", F.inline(F.transform("mentions", located)))
        .withColumn("kind", kind)
        .withColumn(
            "value",
            F.coalesce(_dispatch_by_kind(lambda kind: kind.value_of(mention)), mention),
        )
    )


def _assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Draw a ``surrogate`` for each entity, and again for those whose draw collides.

    Of rivals for one draw the least value wins. Where a format has no room left, the surrogate
    grows by a character every few draws, so drawing always ends.
    """
    taken = [entities.toDF("kind", "surrogate")]
    assigned = []
    for attempt in count():
        winners = written(
            entities.groupBy(
                "kind", _generate_surrogate(key, attempt).alias("surrogate")
            )
            .agg(F.min("value").alias("value"))
            .join(union_all(taken), ["kind", "surrogate"], "left_anti")
        )
        assigned.append(winners)
        taken.append(winners.drop("value"))
        if winners.count() == entities.count():
            return union_all(assigned)
        entities = written(entities.join(winners, _ENTITY_KEY, "left_anti"))


def _generate_surrogate(key: bytes, attempt: int) -> Column:
    family = _dispatch_by_kind(lambda kind: kind.family_of(F.col("value")))
    message = F.concat_ws("\n", "kind", family, F.lit(attempt))
    keyed = F.sha2(F.concat(F.lit(key.hex()), message), 384)
    padding = F.repeat(F.substring("value", 1, 1), attempt // _ATTEMPTS_PER_LENGTH)
    model = F.concat(padding, "value")
    return let(
        keyed, lambda seed: _dispatch_by_kind(lambda kind: kind.draw(model, seed))
    )


def _given_name_mapping(key: bytes) -> Column:
    """A map that moves every name one on in a keyed ordering of its list, so none can collide."""
    swaps = []
    for names in GIVEN_NAMES.values():
        ring = sorted(names, key=lambda name: hmac.digest(key, name.encode(), "sha256"))
        swaps += zip(ring, ring[1:] + ring[:1])
    return F.create_map(*map(F.lit, chain(*swaps)))


def _dispatch_by_kind(expression: Callable[[PiiKind], Column]) -> Column:
    cases = (
        F.when(F.col("kind") == kind.name, expression(kind))
        for kind in (*KINDS, SURNAME)
    )
    return F.coalesce(*cases)


def _reassemble(affected: DataFrame, replaced: DataFrame) -> DataFrame:
    length = F.length("replacement").cast("bigint")
    end = F.sum(F.col("gap") + length).over(Window.partitionBy("row").orderBy("place"))
    entity = F.struct("kind", (end - length).alias("start"), length.alias("length"))
    in_order = (
        replaced.select(
            "row", F.struct("place", "replacement", entity.alias("entity")).alias("it")
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("it")).alias("new"))
    )
    surrogates, entities = (
        F.coalesce(f"new.{it}", F.array()) for it in ("replacement", "entity")
    )
    pieces = F.zip_with("gaps", surrogates, lambda gap, new: F.concat_ws("", gap, new))
    return affected.join(in_order, "row", "left").select(
        "doc_id", F.array_join(pieces, "").alias("text"), entities.alias("entities")
    )
