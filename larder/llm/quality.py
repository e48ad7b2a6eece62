"""Quality rules: fixed limits, then rejection of robust multivariate outliers.

Each text becomes a vector of transformed statistics (``FEATURES``).  What
is usual differs by language and source, so each such group gets its own
centre and covariance, estimated so that bad texts cannot bend them: the
*minimum covariance determinant* takes the three quarters of the group
whose covariance has the smallest determinant.  It is found by
concentration steps, each of which keeps the rows nearest to the last
estimate, from two starts; the lower determinant wins.  A text whose
Mahalanobis distance from its group is beyond the limit is rejected.

All groups are estimated at once by aggregates that combine before the
shuffle, so a source with a third of all rows is no burden to one task.
Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.storage import freeze_as_table
from larder.sources.tables import read_table

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Share of a group that its estimate rests on, and concentration steps towards it.
CORE_SHARE = 0.75
STEPS = 3
#: Squared distance beyond which a text is rejected; a text drawn from a normal distribution of four
#: features exceeds it once in a hundred million.
LIMIT = 45.0
#: Half the chi-square distribution with four degrees of freedom lies below this.
USUAL = 3.357

_SPACES = " \t\n\x0b\f\r"
_SPACE_RUN = r"[ \x09-\x0D]+"

#: The least spread of each feature, so that one which is constant in a group doesn't turn the
#: smallest deviation into an outlier.
FEATURES = {"word_length": 0.5, "symbols": 0.3, "repeated_lines": 0.3, "repeated_words": 0.05}

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _pairs(values: Column, by: int, combine) -> Column:
    """``combine`` of each element and the one ``by`` places on."""
    rest = F.greatest(F.size(values) - by, F.lit(0))
    return F.zip_with(F.slice(values, 1, rest), F.slice(values, by + 1, rest), combine)


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without its text, with counts over each whole text (bigint, 0 for null or empty).

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that are equal to an earlier line;
    ``n_repeat_words``, words inside runs of ``WINDOW_WORDS`` words that
    occur more than once.  Columns with these names are replaced.
    """
    kept = df.drop(*STATISTICS)
    others = [c for c in kept.columns if c != text]
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.length(F.translate(line, _SPACES, "")) > 0)
    counted = (
        kept.select(*others, whole.alias("_text"))
        .select(
            *others,
            F.array_remove(F.split("_text", _SPACE_RUN), "").alias("_words"),
            lines.alias("_lines"),
            F.length(F.translate("_text", _SPACES, "")).alias("word_chars"),
            (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).alias("n_symbols"),
        )
        .select(
            *others,
            "word_chars",
            "n_symbols",
            F.size("_words").alias("n_words"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
            F.transform("_words", lambda word: F.xxhash64(word)).alias("_runs"),
        )
    )
    # Hashes of runs of 1, 2, 4 and 8 words: each from two of the shorter ones.
    width = 1
    while width < WINDOW_WORDS:
        counted = counted.withColumn("_runs", _pairs(F.col("_runs"), width, lambda a, b: F.xxhash64(a, b)))
        width *= 2
    # Where a run occurs again, its places are neighbours once sorted by hash.
    places = F.sort_array(F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    again = _pairs(F.col("_places"), 1, lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.array_compact(again))))
    covered = _pairs(F.col("_starts"), 1, lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS)))
    total = F.aggregate(covered, F.lit(WINDOW_WORDS), lambda total, n: total + n)
    return (
        counted.withColumn("_places", F.when(repeats, places))
        .withColumn("_starts", starts)
        .withColumn("n_repeat_words", F.coalesce(total, F.lit(0)))
        .select(*others, *(F.col(c).cast("bigint").alias(c) for c in STATISTICS))
    )


def _features() -> dict[str, Column]:
    """Each feature from a text's statistics; texts have words here."""
    per_word = lambda count: F.col(count) / F.col("n_words")
    return {
        "word_length": per_word("word_chars"),
        "symbols": F.log1p(100 * per_word("n_symbols")),
        "repeated_lines": F.log1p(100 * per_word("n_dup_lines")),
        "repeated_words": per_word("n_repeat_words"),
    }


def _whitening(estimates: DataFrame) -> DataFrame:
    """Add ``w_i_j``, the inverse of the covariance's Cholesky factor, and ``log_det``, from ``c_i_j``."""
    n = len(FEATURES)
    for i in range(n):
        for j in range(i + 1):
            rest = sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            value = F.col(f"c_{j}_{i}") - rest
            estimates = estimates.withColumn(f"l_{i}_{j}", F.sqrt(value) if i == j else value / F.col(f"l_{j}_{j}"))
    for i in range(n):
        for j in range(i + 1):
            rest = sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            estimates = estimates.withColumn(f"w_{i}_{j}", ((1.0 if i == j else 0.0) - rest) / F.col(f"l_{i}_{i}"))
    log_det = 2 * sum((F.log(f"l_{i}_{i}") for i in range(n)), F.lit(0.0))
    factor = [f"w_{i}_{j}" for i in range(n) for j in range(i + 1)]
    return estimates.select("group", "start", *(f"m_{i}" for i in range(n)), *factor, log_det.alias("log_det"))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row with features from the estimate joined to it."""
    off = [F.col(name) - F.col(f"m_{i}") for i, name in enumerate(FEATURES)]
    rows = [sum((F.col(f"w_{i}_{j}") * off[j] for j in range(i + 1)), F.lit(0.0)) for i in range(len(off))]
    return sum((row * row for row in rows), F.lit(0.0))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Centre and scatter of each ``group`` of ``rows`` by minimum covariance determinant."""
    floors = list(FEATURES.values())
    n = len(floors)
    # Two starts around the medians: spread as the middle two thirds of the rows, and the least spread.
    cuts = {f"q_{i}": F.percentile_approx(name, [0.17, 0.5, 0.83], 1000) for i, name in enumerate(FEATURES)}
    start = rows.groupBy("group").agg(*(q.alias(name) for name, q in cuts.items())).withColumn(
        "start", F.explode(F.array(F.lit(0), F.lit(1)))
    )
    spread = lambda i: F.when(F.col("start") == 0, (F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 2).otherwise(0.0)
    scatter = {f"c_{j}_{i}": spread(i) ** 2 + floors[i] ** 2 if i == j else F.lit(0.0) for i in range(n) for j in range(i + 1)}
    centre = {f"m_{i}": F.col(f"q_{i}")[1] for i in range(n)}
    estimates = freeze_as_table(_whitening(start.select("group", "start", *(c.alias(k) for k, c in (scatter | centre).items()))), "estimates")
    for _ in range(STEPS):
        near = rows.join(estimates, "group").withColumn("distance", _distance())
        limits = near.groupBy("group", "start").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        core = near.join(freeze_as_table(limits, "limits"), ["group", "start"]).where("distance <= limit")
        moments = [F.avg(name).alias(f"m_{i}") for i, name in enumerate(FEATURES)]
        for i, a in enumerate(FEATURES):
            moments += [(F.covar_pop(a, b) + (floors[i] ** 2 if i == j else 0.0)).alias(f"c_{j}_{i}") for j, b in list(enumerate(FEATURES))[: i + 1]]
        estimates = freeze_as_table(_whitening(core.groupBy("group", "start").agg(*moments)), "estimates")
    everything = F.struct(*estimates.columns)
    return estimates.groupBy("group").agg(F.min_by(everything, F.struct("log_det", "start")).alias("best")).select("best.*")


def judge(df: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """Statistics of every row's whole text, ``base_failed``, ``distance`` and ``kept``.

    Fixed limits come first: texts with few words (null and empty ones
    among them) or mostly repeated ones fail and take no part in the
    estimates.  Of the rest, outliers of their language and source are not
    kept; a null language or source is a value like any other.  Rows and
    other columns stay, except the text; columns with the new names are
    replaced; an empty table stays empty.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    group = F.concat_ws("\x1f", *(F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in (F.col(language), F.col(source))))
    # Other columns travel as one, so that their names can't meet those of the estimates.
    others = F.struct(*df.drop(text, *STATISTICS, "base_failed", "distance", "kept").columns)
    statistics = text_statistics(df.select(others.alias("others"), group.alias("group"), F.col(text).alias("text")))
    rows = freeze_as_table(statistics.withColumn("base_failed", failed), "statistics")
    fit = rows.where(~F.col("base_failed")).select("group", *(c.alias(k) for k, c in _features().items()))
    best = robust_estimates(fit)
    # Half of a group lies within the usual distance once its scatter has the right scale.
    scale = fit.join(best, "group").groupBy("group").agg(
        F.greatest(F.percentile_approx(_distance(), 0.5, 1000) / USUAL, F.lit(1.0)).alias("scale")
    )
    limits = freeze_as_table(best.join(scale, "group"), "estimates")
    passed = ~F.col("base_failed")
    known = rows.join(limits, "group", "left").withColumns({k: F.when(passed, c) for k, c in _features().items()})
    distance = F.when(passed, _distance() / F.col("scale"))
    kept = passed & F.coalesce(F.col("distance") <= LIMIT, F.lit(True))
    return known.withColumn("distance", distance).withColumn("kept", kept).select(
        "others.*", *STATISTICS, "base_failed", "distance", "kept"
    )


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
