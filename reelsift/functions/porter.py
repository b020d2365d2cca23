"""Porter (1980) suffix stripping as Spark SQL expressions.

The stemmer runs on a DataFrame of distinct words, one projection per step,
so each step's expression only refers to the previous step's output column
and plan size grows linearly. Within a step the word's consonant/vowel
pattern ``cv`` ('c' or 'v' per letter) is computed once; since a letter's
class depends only on the letters before it, the pattern of any stem is a
prefix of the word's pattern. The measure m of a stem is the number of 'vc'
transitions in its pattern.

Variant: the author's later revision of step 2 (bli -> ble, logi -> log) with
fulli -> ful and lessli -> less; words of one or two letters are unchanged; a
four-letter word ending in -ies or -ied keeps -ie; in step 1c a final y
becomes i only after a consonant that is not the first letter; a few
irregular words are fixed or kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Irregular words and their stems, applied instead of the steps.
IRREGULAR = {
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "news": "news",
    "inning": "inning",
    "outing": "outing",
    "canning": "canning",
    "howe": "howe",
    "proceed": "proceed",
    "exceed": "exceed",
    "succeed": "succeed",
}

# Step 2 (m > 0): suffix -> replacement.
STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
    ("logi", "log"), ("fulli", "ful"), ("lessli", "less"),
]

# Step 3 (m > 0): suffix -> replacement.
STEP3 = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""), ("ness", ""),
]

# Step 4 (m > 1): suffixes removed; -ion only after s or t.
STEP4 = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion",
    "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]

_CV = (
    "aggregate(split(w, ''), '', (acc, ch) -> concat(acc, CASE "
    "WHEN ch IN ('a', 'e', 'i', 'o', 'u') THEN 'v' "
    "WHEN ch = 'y' AND acc != '' AND right(acc, 1) = 'c' THEN 'v' "
    "ELSE 'c' END))"
)


def _stem(k: int) -> str:
    return f"substring(w, 1, length(w) - {k})"


def _m(k: int) -> str:
    return f"regexp_count(substring(cv, 1, length(w) - {k}), 'vc')"


def _has_vowel(k: int) -> str:
    return f"(instr(substring(cv, 1, length(w) - {k}), 'v') > 0)"


def _ends_cvc(k: int) -> str:
    """*o for the stem w[:-k]: c-v-c ending, last letter not w, x or y."""
    n = f"(length(w) - {k})"
    return (f"({n} >= 3 AND substring(cv, {n} - 2, 3) = 'cvc' "
            f"AND substring(w, {n}, 1) NOT IN ('w', 'x', 'y'))")


def _rule_case(rules: list[tuple[str, str, str]]) -> str:
    """Longest matching suffix decides; if its condition fails, no change."""
    ordered = sorted(rules, key=lambda r: -len(r[0]))
    whens = " ".join(
        f"WHEN endswith(w, '{s}') THEN IF({cond}, concat({_stem(len(s))}, '{rep}'), w)" for s, rep, cond in ordered
    )
    return f"CASE {whens} ELSE w END"


def _step1a() -> str:
    return ("CASE WHEN endswith(w, 'sses') THEN " + _stem(2) +
            " WHEN endswith(w, 'ies') THEN IF(length(w) = 4, " + _stem(1) + ", " + _stem(2) + ")"
            " WHEN endswith(w, 'ss') THEN w"
            " WHEN endswith(w, 's') THEN " + _stem(1) + " ELSE w END")


def _step1b_strip() -> str:
    """Returns struct(word, follow): follow marks a removed -ed or -ing."""
    return ("CASE WHEN endswith(w, 'eed') THEN named_struct('w', IF(" + _m(3) + " > 0, " + _stem(1) + ", w), 'f', false)"
            " WHEN endswith(w, 'ied') THEN named_struct('w', IF(length(w) = 4, " + _stem(1) + ", " + _stem(2) + "), 'f', false)"
            " WHEN endswith(w, 'ed') AND " + _has_vowel(2) + " THEN named_struct('w', " + _stem(2) + ", 'f', true)"
            " WHEN endswith(w, 'ing') AND " + _has_vowel(3) + " THEN named_struct('w', " + _stem(3) + ", 'f', true)"
            " ELSE named_struct('w', w, 'f', false) END")


def _step1b_follow() -> str:
    """After -ed/-ing removal: at/bl/iz take an e, doubles lose a letter, short cvc takes an e."""
    double = ("(length(w) >= 2 AND substring(w, -1, 1) = substring(w, -2, 1) AND substring(cv, -1, 1) = 'c' "
              "AND substring(w, -1, 1) NOT IN ('l', 's', 'z'))")
    return ("CASE WHEN NOT f THEN w"
            " WHEN endswith(w, 'at') OR endswith(w, 'bl') OR endswith(w, 'iz') THEN concat(w, 'e')"
            " WHEN " + double + " THEN " + _stem(1) +
            " WHEN " + _m(0) + " = 1 AND " + _ends_cvc(0) + " THEN concat(w, 'e') ELSE w END")


def _step1c() -> str:
    return ("IF(endswith(w, 'y') AND length(w) > 2 AND substring(cv, length(w) - 1, 1) = 'c', "
            "concat(" + _stem(1) + ", 'i'), w)")


def _step2() -> str:
    return _rule_case([(s, r, f"{_m(len(s))} > 0") for s, r in STEP2])


def _step3() -> str:
    return _rule_case([(s, r, f"{_m(len(s))} > 0") for s, r in STEP3])


def _step4() -> str:
    rules = []
    for s in STEP4:
        cond = f"{_m(len(s))} > 1"
        if s == "ion":
            cond = f"({cond} AND substring(w, length(w) - 3, 1) IN ('s', 't'))"
        rules.append((s, "", cond))
    return _rule_case(rules)


def _step5a() -> str:
    return ("IF(endswith(w, 'e') AND (" + _m(1) + " > 1 OR (" + _m(1) + " = 1 AND NOT " + _ends_cvc(1) + ")), "
            + _stem(1) + ", w)")


def _step5b() -> str:
    return ("IF(endswith(w, 'll') AND " + _m(1) + " > 1, " + _stem(1) + ", w)")


def stem_words(words: DataFrame, word_col: str = "word", out_col: str = "stem") -> DataFrame:
    """Adds the Porter stem of each word (meant for a table of distinct words)."""
    df = words.withColumn("w", F.col(word_col))

    def step(df: DataFrame, expr: str) -> DataFrame:
        return df.withColumn("cv", F.expr(_CV)).withColumn("w", F.expr(expr))

    df = step(df, _step1a())
    df = df.withColumn("cv", F.expr(_CV)).withColumn("_s", F.expr(_step1b_strip()))
    df = df.withColumn("w", F.col("_s.w")).withColumn("f", F.col("_s.f")).drop("_s")
    df = step(df, _step1b_follow()).drop("f")
    for expr in (_step1c(), _step2(), _step3(), _step4(), _step5a(), _step5b()):
        df = step(df, expr)
    irregular = F.create_map(*[F.lit(x) for pair in IRREGULAR.items() for x in pair])
    original = F.col(word_col)
    result = (
        F.when(F.length(original) <= 2, original)
        .when(F.try_element_at(irregular, original).isNotNull(), F.try_element_at(irregular, original))
        .otherwise(F.col("w"))
    )
    return df.withColumn(out_col, result).drop("w", "cv")
