"""Finding licence texts in documents with DataFrame functions only.

Five-word shingles of a document are hashed and cut into overlapping windows.  The
smallest hashes of a window under several orders (MinHash, one band each) are
looked up among those of the templates, of which every window of the same length
is indexed.  So an exact copy always shares a window with its template.  A document
with a hit is verified by the share of a template's shingles it really contains.

One other word makes another licence of a short notice, so a notice must be there whole.
It is one window of three-word shingles, found by its smallest hash.  Then a window of
its length must have the same shingles in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.licences import NOTICES
from tickfold.sources.parsing import parse_once

SHINGLE_WORDS = 5
NOTICE_SHINGLE_WORDS = 3
LEAST_CONTAINED = 0.8
#: Shingles that a template has at least; shorter ones are notices.
LEAST_SHINGLES = 16
#: Of the shingles that tell a template from a similar one, the share that must be there.
LEAST_APART = 0.5
#: Shingles in a window of a long template's document, and of one with fewer than two such
#: windows; windows start every half window.
WINDOW, SMALL_WINDOW = 16, 4
#: Window length and mask that reorders the hashes of each band.  An edited copy that keeps four fifths
#: of a long template has windows of its own with a Jaccard similarity near one half; missing
#: every band of three such windows has a probability of 0.5 ** 12.  One of a shorter template
#: has an unchanged small window, for which one band is enough.
BANDS = (
    (WINDOW, 0x0), (WINDOW, 0x5555555555555555), (WINDOW, 0x3333333333333333), (WINDOW, 0x0F0F0F0F0F0F0F0F), (SMALL_WINDOW, 0x0),
)
_NOTICE = -1


def _with_shingles(table: DataFrame, text: Column) -> DataFrame:
    """Add ``shingles`` and ``phrases``, computed once per row whatever follows: hashes of all runs of five and of three words without case and punctuation.

    Null texts and texts of fewer words have none.
    """
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]++", " ")
    words = parse_once(table.withColumn("words", F.transform(F.split(F.trim(plain), " "), lambda word: F.xxhash64(word))))

    def runs(length: int) -> Column:
        first = F.slice("words", 1, F.greatest(F.size("words") - (length - 1), F.lit(0)))
        return F.transform(first, lambda word, at: F.xxhash64(word, *(F.get("words", at + n) for n in range(1, length))))

    return parse_once(words.withColumns({"shingles": runs(SHINGLE_WORDS), "phrases": runs(NOTICE_SHINGLE_WORDS)}).drop("words"))


def _least(shingles: Column, mask: int) -> Column:
    """The smallest hash when compared after an exclusive or with ``mask``."""
    return F.array_min(F.transform(shingles, lambda x: x.bitwiseXOR(F.lit(mask)))).bitwiseXOR(F.lit(mask))


def _tile_minima(window: int, mask: int) -> Column:
    """Least hash of each half window of ``shingles``."""
    size = window // 2
    tiles = F.sequence(F.lit(0), F.floor((F.size("shingles") - 1) / size).cast("int"))
    least = F.transform(tiles, lambda tile: _least(F.slice("shingles", tile * size + 1, size), mask))
    return F.when(F.size("shingles") > 0, least).otherwise(F.array().cast("array<bigint>"))


def _window_minima(tiles: Column, mask: int) -> Column:
    """A window is two half windows, so its least hash is the lesser of theirs."""
    next_tiles = F.slice(tiles, 2, F.greatest(F.size(tiles), F.lit(1)))
    reorder = lambda x: x.bitwiseXOR(F.lit(mask))
    return F.zip_with(tiles, next_tiles, lambda a, b: reorder(F.least(reorder(a), reorder(b))))


def _notice_start() -> Column:
    """Place in ``phrases`` from which all of ``wanted`` follow in order, from 1; null if there is none."""
    places = F.sequence(F.lit(1), F.greatest(F.size("phrases"), F.lit(1)))
    same_first = lambda at: F.get("phrases", at - 1) == F.get("wanted", F.lit(0))
    same = lambda at: same_first(at) & (F.slice("phrases", at, F.size("wanted")) == F.col("wanted"))
    return F.get(F.filter(places, same), F.lit(0))


def _among(hashes: Column, keys: list[int]) -> Column:
    return F.filter(hashes, lambda x: x.isin(keys))


def _index(spark: SparkSession, templates: dict[str, str | list[str]]) -> tuple[dict[int, set[int]], DataFrame]:
    """The keys of each band, and (key, license, notice, wanted, apart) of the templates.

    ``apart`` holds, for each similar template of another licence, the shingles that one lacks.
    """
    texts = [(name, text) for name, given in templates.items() for text in ([given] if isinstance(given, str) else given)]
    rows = _with_shingles(spark.createDataFrame(texts, "license string, text string"), F.col("text")).collect()
    long = [(row["license"], row["shingles"], set(row["shingles"])) for row in rows if len(row["shingles"]) >= LEAST_SHINGLES]
    keys: dict[int, set[int]] = {}
    entries = []

    def add(band: int, key: int, *entry) -> None:
        keys.setdefault(band, set()).add(key)
        entries.append((key, *entry))

    for row in rows:
        if row["phrases"] and len(row["shingles"]) < LEAST_SHINGLES:
            add(_NOTICE, min(row["phrases"]), row["license"], True, row["phrases"], [])
    for license, shingles, own in long:
        similar = [other for name, _, other in long if name != license and 2 * len(own & other) >= len(own)]
        apart = [list(own - other) for other in similar if own - other]
        length = WINDOW if len(shingles) >= 2 * WINDOW else SMALL_WINDOW
        for band, (window, mask) in enumerate(BANDS):
            if window == length:
                for key in {min(shingles[at : at + window], key=lambda x: x ^ mask) for at in range(len(shingles) - window + 1)}:
                    add(band, key, license, False, list(own), apart)
    schema = "key bigint, license string, notice boolean, wanted array<bigint>, apart array<array<bigint>>"
    return keys, spark.createDataFrame(entries, schema).distinct()


def scan_licenses(docs: DataFrame, templates: dict[str, str | list[str]] | None = None) -> DataFrame:
    """(doc_id, license, contained, first_word) for each licence text found in a document.

    ``templates`` has one or several wordings of three words or more by licence.
    ``contained`` is the share of the wording's shingles that the document
    has: 1 for a short notice, 0.8 at least for a longer text.  ``first_word`` is the place of the first one,
    from 0.  Documents without a licence, null and empty texts give no row.  Rows that repeat a doc_id count as one.
    """
    keys, index = _index(docs.sparkSession, templates or NOTICES)
    hashed = _with_shingles(docs.select("doc_id", "text"), F.col("text")).drop("text")
    found = [_among(F.col("phrases"), sorted(keys.get(_NOTICE, ())))]
    for band, (window, mask) in enumerate(BANDS):
        if band in keys:
            hashed = hashed.withColumn(f"tiles{band}", _tile_minima(window, mask))
            found.append(_among(_window_minima(F.col(f"tiles{band}"), mask), sorted(keys[band])))
    hits = parse_once(
        parse_once(hashed).select("doc_id", "shingles", "phrases", F.array_distinct(F.concat(*found)).alias("hits"))
    ).filter(F.size("hits") > 0)
    pairs = hits.select("doc_id", "shingles", "phrases", F.explode("hits").alias("key")).join(F.broadcast(index), "key")
    present = lambda some: F.size(F.array_intersect("has", some)) >= LEAST_APART * F.size(some)
    return (
        pairs.withColumn("has", F.col("shingles"))
        .withColumn("start", F.when(F.col("notice"), _notice_start()))
        .withColumn("shared", F.when(~F.col("notice"), F.array_intersect("has", "wanted")))
        .withColumn("contained", F.when(F.col("notice"), F.when(F.col("start").isNotNull(), 1.0)).otherwise(F.size("shared") / F.size("wanted")))
        .filter((F.col("contained") >= LEAST_CONTAINED) & F.forall("apart", present))
        .withColumn("first_word", F.coalesce("start", F.array_position("has", F.get("shared", F.lit(0)))) - 1)
        .groupBy("doc_id", "license")
        .agg(F.max("contained").alias("contained"), F.min("first_word").alias("first_word"))
    )
