"""License notice detection using only built-in Spark functions.

Documents are split into overlapping windows of word shingles, and templates into chunks that fit
in the overlap. MinHash LSH pairs each window with the chunks that share a band key. Each candidate
is then verified by exact shingle containment of the full template in the passage around the window.
Templates are broadcast in bounded batches, and only candidate passages are shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, as_column, div
from tallyloom.llm.license_templates import TEMPLATES
from tallyloom.operators.joins import join_null_safe, union_all
from tallyloom.sources.local import create_local_df
from tallyloom.sources.scratch import materialize


@dataclass(frozen=True)
class ScanSettings:
    """Shingling, LSH and broadcast settings for a license scan.

    A match must contain at least the fraction ``containment`` of a template's shingles, each of
    which is ``shingle_words`` words long.

    Template chunks have ``piece_shingles`` shingles. Windows have twice as many and overlap by half.
    Each band has ``band_rows`` MinHash values; 1 suits short notices, whose similarity to a window is low.

    Each broadcast holds templates totalling at most ``broadcast_chars``, or a single longer template.
    A larger catalogue takes several passes over the documents and gives the same result.
    """

    shingle_words: int = 3
    containment: float = 0.8
    piece_shingles: int = 4
    band_rows: int = 1
    miss_probability: float = 1e-4
    broadcast_chars: int = 256 << 10

    @property
    def window_shingles(self) -> int:
        """Number of shingles in a window."""
        return 2 * self.piece_shingles

    @property
    def band_collision(self) -> float:
        """Lower bound on the probability that a single band retrieves a matching template.

        At least one chunk of the template meets the containment threshold. Each of its shared shingles
        lies in a window, and is as likely as any other to be the MinHash of the union of window and chunk.
        """
        return min(
            math.ceil(self.containment * size)
            / (self.window_shingles + size - 1) ** self.band_rows
            for size in range(1, self.piece_shingles + 1)
        )

    @property
    def bands(self) -> int:
        """Number of bands needed for a false negative rate of at most ``miss_probability``."""
        return math.ceil(
            math.log(self.miss_probability) / math.log(1 - self.band_collision)
        )


DEFAULT_SCAN_SETTINGS = ScanSettings()

_DOCUMENT_KEYS = ("doc_id", "text_hash")


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    settings: ScanSettings = DEFAULT_SCAN_SETTINGS,
) -> DataFrame:
    """Scan each row's full ``text`` and return ``doc_id``, the sorted ``licenses`` and the highest ``containment``.

    ``templates`` are (license, notice text) pairs; a template shorter than one shingle never matches.
    Matching ignores case, punctuation and line breaks. When similar templates match the same words,
    such as two versions of a license, only the best match is kept, including ties.

    Unmatched and null texts get an empty license list and a null containment. Rows with duplicate
    or null ids each get the result for their own text. Other columns are ignored.
    """
    keyed_df = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    matches_df = union_all(
        _find_matches(keyed_df, batch, settings)
        for batch in _batch_templates(templates, settings.broadcast_chars)
    )

    detected_df = (
        _select_best_matches(matches_df)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.max("containment").alias("containment"),
        )
    )
    licenses = F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses")
    return join_null_safe(
        keyed_df.drop("text"), detected_df, _DOCUMENT_KEYS, "left"
    ).select("doc_id", licenses, "containment")


def _batch_templates(
    templates: Sequence[tuple[str, str]], max_chars: int
) -> Iterator[list[tuple[int, str, str]]]:
    """Yield indexed templates in batches of at most ``max_chars`` characters, or of one oversized template."""
    batch, batch_chars = [], 0
    for template_id, (license_name, text) in enumerate(templates):
        length = len(text or "")
        if batch and batch_chars + length > max_chars:
            yield batch
            batch, batch_chars = [], 0
        batch.append((template_id, license_name, text))
        batch_chars += length
    yield batch


def _find_matches(
    rows: DataFrame,
    template_batch: Sequence[tuple[int, str, str]],
    settings: ScanSettings,
) -> DataFrame:
    templates_df = create_local_df(
        rows.sparkSession, template_batch, "template int, license string, text string"
    )
    tokenized_df = _with_shingles(templates_df, settings)
    return materialize(
        _verify_candidates(
            _retrieve_candidates(rows, tokenized_df, settings), tokenized_df, settings
        ),
        "license-matches",
    )


def _with_shingles(rows: DataFrame, settings: ScanSettings) -> DataFrame:
    """Replace ``text`` with its tokens (``words``) and shingle count (``length``)."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    num_shingles = F.size("words") - settings.shingle_words + 1
    return (
        rows.withColumn("words", words).drop("text").withColumn("length", num_shingles)
    )


def _range_array(end: Column, step: int = 1) -> Column:
    """Return an array column equivalent to ``range(0, end, step)``."""
    return F.when(end > 0, F.sequence(F.lit(0), end - 1, F.lit(step))).otherwise(
        F.array().cast("array<int>")
    )


def _with_lsh_bands(rows: DataFrame, size: int, settings: ScanSettings) -> DataFrame:
    """Explode to one row per LSH band for each span of ``size`` shingles, adding ``start`` and ``band_key``.

    Shingle hashes are separate columns rather than an array, so the whole computation supports codegen.
    """

    def hash_shingle(offset: int) -> Column:
        # Clamp out-of-range offsets to the last shingle; repeating it does not change the MinHash.
        shingle_start = F.least(F.col("start") + offset, F.col("length") - 1)
        return F.xxhash64(
            *[F.get("words", shingle_start + i) for i in range(settings.shingle_words)]
        )

    def compute_minhash(band_row: int) -> Column:
        seed = F.xxhash64("band", F.lit(band_row))
        seeded_hashes = [
            F.xxhash64(F.col(name).bitwiseXOR(seed)) for name in shingle_hashes
        ]
        return F.least(*seeded_hashes) if size > 1 else seeded_hashes[0]

    shingle_hashes = {
        f"shingle_{offset}": hash_shingle(offset) for offset in range(size)
    }
    return (
        rows.withColumn(
            "start", F.explode(_range_array(F.col("length"), settings.piece_shingles))
        )
        .withColumns(shingle_hashes)
        .withColumn("band", F.explode(_range_array(F.lit(settings.bands))))
        .select(
            *rows.columns,
            "start",
            F.xxhash64(*map(compute_minhash, range(settings.band_rows))).alias(
                "band_key"
            ),
        )
    )


def _retrieve_candidates(
    rows: DataFrame, templates_df: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Join document windows to template chunks on band key and extract the candidate passage around each hit."""
    margin = settings.window_shingles + div("length", 4).cast("int")
    chunks_df = _with_lsh_bands(templates_df, settings.piece_shingles, settings).select(
        "band_key",
        "template",
        (F.col("start") + margin).alias("words_before"),
        (F.size("words") + 2 * margin).alias("passage_words"),
    )
    windows_df = _with_lsh_bands(
        _with_shingles(rows, settings), settings.window_shingles, settings
    )
    passage_start = F.greatest(F.col("start") - F.col("words_before"), F.lit(0))
    passage = F.array_join(
        F.slice("words", passage_start + 1, F.col("passage_words")), " "
    )
    hits_df = windows_df.join(F.broadcast(chunks_df), "band_key")
    return hits_df.select(
        *_DOCUMENT_KEYS,
        "template",
        passage_start.alias("first"),
        passage.alias("passage"),
    ).distinct()


def _build_shingles(words: ColumnLike, settings: ScanSettings) -> Column:
    width, words = settings.shingle_words, as_column(words)
    starts = _range_array(F.size(words) - width + 1)
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start + 1, width), " ")
    )


def _verify_candidates(
    candidates_df: DataFrame, templates_df: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Keep candidates that meet the containment threshold, with the matched shingles' document offsets in ``places``."""
    template_shingles_df = templates_df.select(
        "template",
        "license",
        F.array_distinct(_build_shingles("words", settings)).alias("wanted"),
    )
    containment = F.try_divide(
        F.size(F.array_intersect("wanted", "seen")), F.size("wanted")
    )
    offsets = F.transform(
        "seen",
        lambda shingle, i: F.when(
            F.array_contains("wanted", shingle), F.col("first") + i
        ),
    )
    return (
        candidates_df.withColumn("words", F.split("passage", " "))
        .withColumn("seen", _build_shingles("words", settings))
        .join(F.broadcast(template_shingles_df), "template")
        .select(
            *_DOCUMENT_KEYS,
            "license",
            containment.alias("containment"),
            F.array_compact(offsets).alias("places"),
        )
        .filter(F.col("containment") >= settings.containment)
        .distinct()
    )


def _select_best_matches(matches_df: DataFrame) -> DataFrame:
    """Drop matches that share a shingle position with a higher-containment match."""
    exploded_df = (
        matches_df.withColumn("match", F.xxhash64("places"))
        .withColumn("place", F.explode("places"))
        .drop("places")
    )
    max_containment = F.max("containment").over(
        Window.partitionBy(*_DOCUMENT_KEYS, "place")
    )
    return (
        exploded_df.withColumn("best", max_containment)
        .groupBy(*_DOCUMENT_KEYS, "license", "containment", "match")
        .agg(F.max("best").alias("best"))
        .filter(F.col("containment") == F.col("best"))
    )
