"""Detect the licences that apply to each file across repositories, using only built-in Spark functions.

In-file notices and licence files are matched to templates by TF-IDF; see ``license_notices``. A file without its own
notice inherits from the licence files in its nearest ancestor folder. Only the text around keywords is kept, and
regions are deduplicated so that each is scored once, however many files contain it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.documents import text_or_empty
from trendspark.llm.license_notices import (
    detect_declared_licenses,
    has_cue,
    extract_notice_regions,
)
from trendspark.llm.license_templates import (
    RIGHTS_RESERVED,
    UNRECOGNISED,
    default_templates,
)
from trendspark.llm.runtime import store, store_and_count
from trendspark.operators.joins import broadcast_if_small
from trendspark.sources.locations import Location, scratch_folder

# Matches names such as LICENSE, COPYING.LIB, LICENSE-APACHE-2.0.txt and MIT-LICENSE, but not license.py.
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)([^/]{1,30}[-_])?((un)?licen[cs]e|copying\d?)([-_][^/.]*|[-_][^/]*\d)?"
    r"(\.(lesser|lib|(apache|bsd|isc|mit|mpl|psf|[al]?gpl)[\w-]*(\.\d)?))?(\.(txt|md|rst))?$"
)


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.6
) -> DataFrame:
    """Scan each file's ``text`` and return its ``doc_id``, ``repository``, ``path`` and applicable licences.

    ``licenses`` lists them in notice order, as identifiers from ``templates`` (``license``, ``text``). ``license`` is
    the first, ``similarity`` is its cosine similarity to the template, and ``license_path`` is the file declaring it.
    ``origin`` is ``own`` for a licence file or a file with a notice, ``inherited`` for licences from the nearest
    folder with licence files, or ``none``, in which case the list is empty and the other three columns are null.

    The whole text is searched, up to the maximum length of a Spark string. A notice matches if it reaches
    ``min_similarity`` and has its template's name, version and restrictions. A declaration of any other licence is
    reported as ``NOASSERTION``, as is a licence file that declares nothing; both block inheritance from ancestor
    folders, whose terms may not apply. "All rights reserved" is overridden by any other notice and, outside a licence
    file, by an inherited licence. Within a folder's licence files, recognised licences sort first, then by path.

    Null text is treated as empty. A file with a null repository or path neither inherits nor propagates licences.
    Duplicate rows are preserved, extra columns are ignored, and empty input produces empty output.
    """
    spark = files.sparkSession
    lowered = F.lower(text_or_empty())
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    ).alias("is_license_file")
    regions = F.when(has_cue(lowered), extract_notice_regions(lowered)).alias("regions")
    regions_hash = F.when(F.size("regions") > 0, F.unhex(F.md5(F.to_json("regions"))))
    with scratch_folder(spark) as scratch:
        file_regions = files.select(
            "doc_id",
            "repository",
            "path",
            _parent_folder().alias("folder"),
            is_license_file,
            regions,
        )
        file_regions = store(file_regions.withColumn("wording", regions_hash), scratch)
        templates = default_templates(spark) if templates is None else templates
        notices_and_count = store_and_count(
            _notices_by_region_list(file_regions, templates, min_similarity, scratch),
            scratch,
        )
        file_notices = store(
            _with_own_notices(
                file_regions.drop("regions"), broadcast_if_small(*notices_and_count)
            )
        )
        inherited_notices = store(_nearest_license_files(file_notices, scratch))

    # Files that cannot inherit bypass the join to avoid skew on null join keys.
    has_join_keys = F.col("repository").isNotNull() & F.col("folder").isNotNull()
    joined = file_notices.filter(has_join_keys).join(
        inherited_notices, ["repository", "folder"], "left"
    )
    is_rights_reserved_only = ~F.col("is_license_file") & (
        F.col("own")[0]["license"] == RIGHTS_RESERVED
    )
    use_own_notices = F.col("own").isNotNull() & ~(
        is_rights_reserved_only & F.col("inherited").isNotNull()
    )
    effective_notices = F.when(use_own_notices, F.col("own")).otherwise(
        F.col("inherited")
    )
    return joined.unionByName(
        file_notices.filter(~has_join_keys), allowMissingColumns=True
    ).select(
        "doc_id",
        "repository",
        "path",
        *[
            effective_notices[0][name].alias(name)
            for name in ("license", "similarity", "license_path")
        ],
        F.when(use_own_notices, "own")
        .when(effective_notices.isNotNull(), "inherited")
        .otherwise("none")
        .alias("origin"),
        F.coalesce(effective_notices["license"], F.array()).alias("licenses"),
    )


def _parent_folder() -> Column:
    """Return the parent folder of ``path`` with a trailing slash, or an empty string at the repository root."""
    normalized_path = F.regexp_replace(F.concat(F.lit("/"), "path"), r"/(\.?/)+", "/")
    return F.regexp_extract(normalized_path, r"(?s)^/(.*/)?", 1)


def _notices_by_region_list(
    files: DataFrame, templates: DataFrame, min_similarity: float, scratch: Location
) -> DataFrame:
    """Return the ``notices`` (``license``, ``similarity``) of each distinct region list that declares a licence."""
    exploded = files.select("wording", F.posexplode("regions").alias("number", "text"))
    exploded = exploded.withColumn("region", F.unhex(F.md5("text")))
    regions = store(exploded.select("region", "text").distinct(), scratch)
    declared_licenses = store(
        detect_declared_licenses(regions, templates, min_similarity, scratch), scratch
    )
    matches = exploded.drop("text").distinct().join(declared_licenses, "region")
    notices = _deduplicate_notices(
        matches, ["wording"], F.struct("number", "place", "license", "similarity")
    )
    license_grants = F.filter(
        "notices", lambda notice: notice["license"] != RIGHTS_RESERVED
    )
    return notices.withColumn(
        "notices",
        F.when(F.size(license_grants) > 0, license_grants).otherwise(F.col("notices")),
    )


def _deduplicate_notices(df: DataFrame, keys: list[str], notice: Column) -> DataFrame:
    """Collect sorted ``notices`` per key, one per licence, so the number of template licences bounds the array size."""
    first_notices = df.groupBy(*keys, "license").agg(F.min(notice).alias("notice"))
    return first_notices.groupBy(*keys).agg(
        F.sort_array(F.collect_list("notice")).alias("notices")
    )


def _with_own_notices(files: DataFrame, notices: DataFrame) -> DataFrame:
    """Add the ``own`` array of notices. Most files have a null ``wording`` and bypass the join to avoid skew."""

    def build_notice(spdx_id: Column, similarity: Column) -> Column:
        return F.struct(
            spdx_id.alias("license"),
            similarity.alias("similarity"),
            F.col("path").alias("license_path"),
        )

    has_regions = F.col("wording").isNotNull()
    joined = files.filter(has_regions).join(notices, "wording", "left")
    declared_notices = F.transform(
        "notices", lambda notice: build_notice(notice["license"], notice["similarity"])
    )
    fallback_notices = F.when(
        F.col("is_license_file"),
        F.array(build_notice(F.lit(UNRECOGNISED), F.lit(None).cast("double"))),
    )
    all_files = joined.unionByName(files.filter(~has_regions), allowMissingColumns=True)
    return all_files.withColumn(
        "own", F.coalesce(declared_notices, fallback_notices)
    ).drop("wording", "notices")


def _nearest_license_files(files: DataFrame, scratch: Location) -> DataFrame:
    """For each folder with files, return the notices ``inherited`` from the nearest licence files at or above it."""
    keys = ["repository", "ancestor"]
    license_files = files.filter("is_license_file").withColumnRenamed(
        "folder", "ancestor"
    )
    exploded = license_files.select(
        *keys, F.posexplode("own").alias("number", "notice")
    ).select("*", "notice.license")
    sort_key = F.struct(
        (F.col("license") == UNRECOGNISED).alias("is_unknown"),
        "notice.license_path",
        "number",
        "notice",
    )
    folder_notices = _deduplicate_notices(exploded, keys, sort_key).withColumn(
        "notices", F.col("notices.notice")
    )

    depths = F.sequence(F.lit(0), F.regexp_count("folder", F.lit("/")))
    ancestor_path = F.concat(
        F.call_function("substring_index", F.col("folder"), F.lit("/"), F.col("depth")),
        F.lit("/"),
    )
    ancestors = (
        files.select("repository", "folder")
        .dropna()
        .distinct()
        .withColumn("depth", F.explode(depths))
        .withColumn("ancestor", F.when(F.col("depth") > 0, ancestor_path).otherwise(""))
    )
    return (
        ancestors.join(store(folder_notices, scratch), keys)
        .groupBy("repository", "folder")
        .agg(F.max_by("notices", "depth").alias("inherited"))
    )
