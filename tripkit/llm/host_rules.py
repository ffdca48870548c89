"""Quality rules for documents and for the hosts they come from.

Rules look at counts of a text. A host whose documents break a rule too often loses all
of them, also those that pass every rule themselves. Hosts with few documents say little
about themselves, so their rates are drawn towards the rate that is usual among hosts.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.frequent import join_dealt
from tripkit.session import stored

#: Rules that a document must pass itself: they are true for documents that fail.
TEXT_RULES = {
    "too_short": "n_words < 50",
    "repeats_words": "100 * n_repeat_words > 50 * n_words",
}

#: Rules that tell about a host. Shortness is missing: short pages are no sign of a bad host.
HOST_RULES = {
    "repeats_words": TEXT_RULES["repeats_words"],
    "repeats_lines": "10 * n_dup_lines > 3 * n_lines",
    "symbols": "10 * n_symbols > n_words",
    "odd_words": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 15 * n_words)",
}

_SPACE = r"\\x09-\\x0D\\x20"

#: Words of a text; lambda variables below hold each array once.
_WORDS = f"filter(split(text, '[{_SPACE}]+'), w -> w <> '')"
_LINES = f"filter(split(text, '\\n'), l -> l RLIKE '[^{_SPACE}]')"

#: Hashes of all windows of three words, by their place.
_WINDOWS = "transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> xxhash64(w, words[i + 1], words[i + 2]))"

#: Places of windows that occur again: neighbours among the sorted windows.
_AGAIN = """transform(
    filter(transform(sorted, (x, i) -> struct(x.i AS i, x.h <=> get(sorted, i - 1).h OR x.h <=> get(sorted, i + 1).h AS again)), x -> x.again),
    x -> x.i)"""

#: Words under such windows, each counted once.
_COVERED = """aggregate(
    sort_array(again), struct(CAST(0 AS BIGINT) AS words, -3 AS last),
    (a, i) -> struct(a.words + least(3, i - a.last) AS words, i AS last), a -> a.words)"""


def _with(name: str, value: str, result: str) -> str:
    """SQL for ``result``, in which ``name`` stands for a value that is computed once."""
    return f"transform(array({value}), {name} -> {result})[0]"


_REPEATED = _with("windows", _WINDOWS, f"""IF(size(array_distinct(windows)) = size(windows), CAST(0 AS BIGINT),
    {_with("sorted", "sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i)))", _with("again", _AGAIN, _COVERED))})""")

_COUNTS = _with("words", _WORDS, f"""struct(
    CAST(size(words) AS BIGINT) AS n_words, CAST(length(array_join(words, '')) AS BIGINT) AS word_chars,
    {_REPEATED} AS n_repeat_words)""")

_LINE_COUNTS = _with("lines", _LINES, """struct(
    CAST(size(lines) AS BIGINT) AS n_lines, CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines)""")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` but the text, which gives way to counts of it.

    ``n_words`` (runs without white space), ``word_chars`` (code points in them),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words`` (words in windows
    of three that the text holds twice or more). A null text has none of all.
    """
    others = [F.col(c) for c in docs.columns if c != text_col]
    texts = docs.select(F.struct(*others).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    symbols = "CAST(length(regexp_replace(text, '[^#*$%&|<>]+', '')) AS BIGINT) AS n_symbols"
    counted = texts.selectExpr("row", f"{_COUNTS} AS c", f"{_LINE_COUNTS} AS l", symbols)
    return counted.selectExpr("row.*", *(("l." if "lines" in c else "" if c == "n_symbols" else "c.") + c for c in COUNTS))


def usual_rate(rates: DataFrame, failures: str, total: str) -> tuple[float, float]:
    """The mean failure rate of hosts, and how many documents' worth of evidence it weighs.

    A beta distribution with the mean and variance of the hosts' rates, less the variance
    that chance alone gives them. Where hosts differ no more than by chance, the weight is
    infinite; so it is for a single host.
    """
    rate = F.col(failures) / F.col(total)
    mean, spread, chance = rates.agg(F.avg(rate), F.var_samp(rate), F.avg(1 / F.col(total))).first()
    if mean is None:
        return 0.0, 0.0
    alone = mean * (1 - mean)
    between = (spread or 0.0) - alone * chance
    return mean, max(alone / between - 1, 0.0) if between > 0 else float("inf")


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "host", *,
    worst: float = 0.5, text_rules: dict[str, str] = TEXT_RULES, host_rules: dict[str, str] = HOST_RULES,
) -> DataFrame:
    """Judge every document by its own text and by its host.

    Rules are SQL conditions on the counts of :func:`text_counts`, true for failures. A
    host fails if its shrunk rate of failures of any host rule is above ``worst``. Returns
    one row per input row: ``id``, the counts, ``text_failed``, ``host_failed`` and
    ``kept`` (neither failed). Documents without a host are judged by their text alone.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(host_col).alias("host"))
    counted = stored(text_counts(rows), "text-counts")
    broken = [F.count_if(F.expr(rule)).alias(f"broken_{name}") for name, rule in host_rules.items()]
    hosts = stored(counted.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("uses"), *broken), "hosts")
    failed = F.lit(False)
    for name in host_rules:
        mean, weight = usual_rate(hosts, f"broken_{name}", "uses")
        shrunk = F.lit(mean) if weight == float("inf") else (F.col(f"broken_{name}") + mean * weight) / (F.col("uses") + weight)
        failed |= shrunk > worst
    verdicts = hosts.select("host", "uses", failed.alias("host_failed"))
    judged = join_dealt(counted.where("host IS NOT NULL"), verdicts, ["host"], ["id"])
    judged = judged.unionByName(counted.where("host IS NULL").withColumn("host_failed", F.lit(False)))
    text_failed = F.expr(" OR ".join(f"({rule})" for rule in text_rules.values()) or "false")
    return judged.select(
        "id", *COUNTS, text_failed.alias("text_failed"), "host_failed", (~text_failed & ~F.col("host_failed")).alias("kept")
    )
