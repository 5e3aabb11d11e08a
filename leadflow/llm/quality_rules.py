"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.corpus import sanitize_text, split_words


class Threshold(NamedTuple):
    """A document breaks the rule if its ``metric`` lies below ``low`` or above ``high``; None is no bound."""

    metric: str
    low: float | None = None
    high: float | None = None


# Too short to judge, or mostly repetition.
BASE_THRESHOLDS = (
    Threshold("n_words", low=50),
    Threshold("repeat_word_ratio", high=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", low=3, high=10),
    Threshold("symbol_ratio", high=0.1),
    Threshold("stop_word_ratio", low=0.05),
    Threshold("dup_line_ratio", high=0.5),
    Threshold("dup_line_char_ratio", high=0.3),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.3),
)

# The commonest function words of English, German, Spanish and French.
STOP_WORDS = """
    the of and to a in is that it was for on with as be by at this from are have not
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
    de la que el en y los del se las por un para con no una su al lo
    le les et du est dans pour qui pas par sur au il ce
""".split()

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each ratio as its numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "dup_line_char_ratio": ("dup_line_chars", "line_chars"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
METRICS = (*COUNTS, *RATIOS)


def apply_rules(
    docs: DataFrame,
    thresholds: Iterable[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add to every row the struct ``quality``, replacing a column of that name.

    It holds all ``METRICS`` and, as ``broken``, the metrics of the rules that the text breaks. Words lie
    between ASCII white space, and only lines with a word count. A null text is empty, a ratio with
    nothing to divide by is 0, and a value equal to its bound passes. Rows are judged one by one.
    """
    thresholds = [Threshold(*row) for row in thresholds]
    if unknown := {rule.metric for rule in thresholds} - set(METRICS):
        raise ValueError(f"No such metrics: {sorted(unknown)}")
    metrics = _let(
        _let(sanitize_text(), lambda text: _counts(text, stop_words)), _build_metrics
    )
    return docs.withColumn(
        "quality",
        _let(metrics, lambda values: _with_rule_violations(values, thresholds)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it, even inside a function over an array."""
    return F.transform(F.array(value), body)[0]


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    def count(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": _total_length(words),
            "n_symbols": F.length(text)
            - F.length(F.regexp_replace(text, "[#*$%&|<>]+", "")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(*stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "line_chars": _total_length(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "dup_line_chars": _total_length(lines)
            - _total_length(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(
                    lines,
                    lambda line: F.left(F.ltrim(line), F.lit(1)).isin("-", "*", "•"),
                )
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    with_a_word = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return _let(
        F.struct(split_words(text).alias("words"), with_a_word.alias("lines")), count
    )


def _total_length(parts: Column) -> Column:
    return F.length(F.concat_ws("", parts))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds more than once.

    Each window is written out with its position as a fourth word. Sorting puts equal ones side by side.
    """

    def covered(windows: Column) -> Column:
        def with_its_twin(place: Column) -> Column:
            this = windows[place]
            following = windows[place + 1]
            same = F.substring_index(this, " ", 3) == F.substring_index(
                following, " ", 3
            )
            return F.when(same, F.array(this, following))

        twins = F.flatten(
            F.array_compact(
                F.transform(F.sequence(F.lit(0), F.size(windows) - 2), with_its_twin)
            )
        )
        starts = F.transform(
            twins, lambda window: F.substring_index(window, " ", -1).cast("int")
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(starts, lambda at: F.array(at, at + 1, at + 2)))
            )
        )

    numbered = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda at: F.concat_ws(
            " ", words[at], words[at + 1], words[at + 2], at.cast("string")
        ),
    )
    return F.when(F.size(words) > 3, _let(F.sort_array(numbered), covered)).otherwise(0)


def _build_metrics(counts: Column) -> Column:
    ratios = (
        F.zeroifnull(F.try_divide(counts[top], counts[base])).alias(name)
        for name, (top, base) in RATIOS.items()
    )
    return F.struct(*(counts[name].alias(name) for name in COUNTS), *ratios)


def _with_rule_violations(metrics: Column, thresholds: list[Threshold]) -> Column:
    broken = (
        F.when(
            (metrics[rule.metric] < F.lit(rule.low))
            | (metrics[rule.metric] > F.lit(rule.high)),
            rule.metric,
        )
        for rule in thresholds
    )
    return metrics.withField(
        "broken", F.array_compact(F.array(*broken).cast("array<string>"))
    )
