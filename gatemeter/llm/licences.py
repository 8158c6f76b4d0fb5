"""Detect each file's licence from its own notice, falling back to the nearest licence file.

Notices and templates are sparse TF-IDF vectors of unigrams and bigrams, and their cosine similarity
is computed with a join on term. Inherited licences are resolved with a join on ancestor directory.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    log,
    max_by,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from gatemeter.llm.licence_passages import NoticeFinder, normalise
from gatemeter.llm.licence_templates import TEMPLATES
from gatemeter.llm.tables import look_up, save
from gatemeter.llm.tasks import map_partitions, to_utf8_bytes

MIN_SIMILARITY = 0.6

# Matches the names of licence files, which apply to a whole directory.
_LICENCE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][a-z0-9-]+(\.\d)?)?(\.(txt|md|rst))?$"
)
_TITLE_PATTERN = re.compile(
    r"\W*+(?:\w++\s++){1,5}licen[cs]e\W++version\s++\d+(?:\.\d+)*"
)


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the ``licence`` of each row of ``doc_id``, ``repository``, ``path`` and ``text``.

    ``origin`` is ``own`` if the text contains a notice, ``inherited`` if a licence file in the same
    or the nearest ancestor directory of the repository applies, and ``none`` otherwise.
    ``licence_path`` and ``similarity`` give the matching file and its score. If a file or directory
    has several matches, the one with the most matching text is chosen, with ties going to the last
    licence by name. Full licence texts mention other licences, so a recognised title takes
    precedence within a licence file. An unrecognised licence file still overrides those in ancestor
    directories: its directory inherits a null licence.

    Header comments and licence files are each scored as a whole. So is every block between blank
    lines, paragraph, pair of adjacent paragraphs or lines, and sentence, regardless of line
    wrapping. A passage without a keyword such as "licence" or "copyright" must share five words
    with a template, or every word of a shorter one, so that a name or version number alone does not
    count as a notice.

    ``templates`` are (licence, text) pairs. A null text has no notice, a file with a null path
    inherits nothing, and a null repository is treated like any other value. Duplicate rows get the
    same result, and other columns are ignored.
    """
    template_vectors = save(_build_template_vectors(files.sparkSession, templates))
    unit_vectors = template_vectors.select(
        "template", "term", col("template_weight") / col("template_norm")
    )
    finder = NoticeFinder(unit_vectors.collect(), min_similarity)
    file_notices = save(
        _extract_notices(files, finder).withColumn(
            "wording", xxhash64("title", "notices")
        )
    )
    matches = _find_best_matches(file_notices, template_vectors, min_similarity)
    scanned_files = save(
        look_up(file_notices.drop("title", "notices"), matches, "wording", how="left")
    )

    has_own_notice = isnotnull("match")
    effective_licence = when(has_own_notice, struct("match", "path")).otherwise(
        col("grant")
    )
    origin = (
        when(has_own_notice, "own")
        .when(isnotnull("grant"), "inherited")
        .otherwise("none")
    )
    return look_up(
        scanned_files,
        _resolve_inherited_licences(scanned_files),
        "directory",
        how="left",
    ).select(
        "doc_id",
        "directory.repository",
        "path",
        effective_licence["match"]["licence"].alias("licence"),
        origin.alias("origin"),
        effective_licence["path"].alias("licence_path"),
        effective_licence["match"]["similarity"].alias("similarity"),
    )


def _extract_title(text: str) -> str:
    """Return the normalised licence name and version that start the text, or an empty string."""
    return normalise(match[0]) if (match := _TITLE_PATTERN.match(text)) else ""


def _extract_notices(files: DataFrame, finder: NoticeFinder) -> DataFrame:
    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *metadata, is_licence_file, text in rows:
            lower_text = text.decode(errors="replace").lower()
            title = _extract_title(lower_text) if is_licence_file else ""
            full_text = normalise(lower_text) if is_licence_file else ""
            notices = {title, full_text, *finder.notices(lower_text)}
            yield *metadata, is_licence_file, title, sorted(notices - {""})

    location_cols = (col(name).cast("string") for name in ("repository", "path"))
    licence_file_flag = coalesce(
        col("path").rlike(_LICENCE_FILE_PATTERN), lit(False)
    ).alias("grants")
    texts = files.select(
        col("doc_id").cast("long"),
        *location_cols,
        licence_file_flag,
        to_utf8_bytes("text"),
    )
    schema = """doc_id long, repository string, path string, grants boolean, title string,
        notices array<string>"""
    folders = array_remove(regexp_extract_all("path", lit("([^/]+)/")), ".")
    directory = struct("repository", folders.alias("folders"))
    return (
        map_partitions(texts, scan_partition, schema)
        .withColumn("directory", directory)
        .drop("repository")
    )


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute sublinear unigram and bigram frequencies of the normalised ``text`` for each key."""
    words = col("words")
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(words, next_words, lambda a, b: concat(a, lit(" "), b))
    return (
        texts.withColumn("words", split("text", " "))
        .select(*keys, explode(concat(words, array_compact(bigrams))).alias("term"))
        .groupBy(*keys, "term")
        .agg((1 + log(count("*"))).alias("frequency"))
    )


def _l2_norm(weight: Column, *keys: str) -> Column:
    return sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    rows = [
        (template_id, licence, normalise(text))
        for template_id, (licence, text) in enumerate(templates)
    ]
    texts = spark.createDataFrame(rows, "template int, licence string, text string")
    doc_frequency = count("*").over(Window.partitionBy("term"))
    return (
        _compute_term_frequencies(texts, "template", "licence")
        .withColumn("rarity", 1 + log(len(templates) / doc_frequency))
        .withColumn("template_weight", col("frequency") * col("rarity"))
        .withColumn("template_norm", _l2_norm(col("template_weight"), "template"))
        .drop("frequency")
    )


def _find_best_matches(
    file_notices: DataFrame, template_vectors: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``match`` for each ``wording`` hash, scoring each distinct notice once."""
    notices = file_notices.select(
        "wording", "title", explode("notices").alias("text")
    ).distinct()
    notices = notices.withColumn("notice", xxhash64("text"))
    term_frequencies = _compute_term_frequencies(
        notices.select("notice", "text").distinct(), "notice"
    )
    # Out-of-vocabulary terms, such as names and years, get the minimum IDF of 1.
    notice_vectors = (
        look_up(
            term_frequencies,
            template_vectors.select("term", "rarity").distinct(),
            "term",
            how="left",
        )
        .withColumn("weight", col("frequency") * coalesce("rarity", lit(1.0)))
        .withColumn("unit", col("weight") / _l2_norm(col("weight"), "notice"))
        .select("notice", "term", "unit")
    )
    dot_product = F.sum(col("unit") * col("template_weight"))
    match = struct("evidence", "licence", "similarity")
    best_per_notice = (
        look_up(notice_vectors, template_vectors.drop("rarity"), "term")
        .groupBy("notice", "template", "licence", "template_norm")
        .agg(
            F.round(dot_product, 9).alias("evidence"),
            F.round(dot_product / col("template_norm"), 9).alias("similarity"),
        )
        .filter(col("similarity") >= min_similarity)
        .groupBy("notice")
        .agg(max_by(match, struct("similarity", "licence")).alias("match"))
    )
    is_title = (col("text") == col("title")).alias("is_title")
    matched_notices = look_up(
        notices.select("wording", "notice", is_title), best_per_notice, "notice"
    )
    best_match = max_by("match", struct("is_title", "match"))
    return matched_notices.groupBy("wording").agg(best_match.alias("match"))


def _resolve_inherited_licences(scanned_files: DataFrame) -> DataFrame:
    """Return the path and match of the nearest licence file at or above each directory, if any."""
    directory_licences = scanned_files.filter("grants").groupBy(
        col("directory").alias("ancestor")
    )
    directory_licences = directory_licences.agg(
        F.max(struct("match", "path")).alias("grant")
    )
    folders = col("directory.folders")
    ancestor = struct(
        "directory.repository", F.slice(folders, 1, "depth").alias("folders")
    )
    ancestors = (
        scanned_files.filter(folders.isNotNull())
        .select("directory")
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size(folders))))
        .withColumn("ancestor", ancestor)
    )
    ancestor_licences = look_up(ancestors, directory_licences, "ancestor")
    return ancestor_licences.groupBy("directory").agg(
        max_by("grant", "depth").alias("grant")
    )
