"""Synthetic annotated sentences for training the personal data model when a corpus has no annotations.

All values are generated. Each sentence contains either personal data or a similar-looking negative example, with or
without a context keyword.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    lit,
    pmod,
    replace,
    size,
    split,
    str_to_map,
    transform,
    translate,
    when,
    xxhash64,
)

from hubbub.llm.personal_formats import (
    CONTEXT_KEYWORDS,
    NEGATIVE_CONTEXT_KEYWORDS,
    UNITS,
    iban_remainder,
    luhn_remainder,
)

# Each template wildcard expands to a random character from its set.
# "?" is a Luhn check digit and "!!" is the pair of IBAN check digits.
_WILDCARDS = {
    "#": "0123456789",
    "%": "123456789",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "0123456789abcdef",
}

# Formats that count as personal data unless a negative context keyword precedes them.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~.~~~~~@~~~~~~.com",
        "~~~##@~~~~.~~~.org",
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~(at)~~~~~.de",
        "~~~~~~ at ~~~~~ dot org",
        "~~~~ AT ~~~~~~~ DOT net",
        "~~~~# @ ~~~~~.fr",
    ),
    "ip": (
        "1##.%#.%#.1##",
        "%#.1##.#.%#",
        "2001:^^^:^^^^:^^:^^^^:^^^:^^^^:^^^",
        "2a0#:^^^^::^^^:^^",
        "fe80::^^^^",
    ),
    "card": (
        "4### #### #### ###?",
        "5###-####-####-###?",
        "4###.####.####.###?",
        "37## ###### ####?",
        "4##############?",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+44 20 #### ####",
        "+49 30 #######",
        "+33#########",
        "+45 #### ###",
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0% ## ## ## ##",
        "0%## ### ####",
        "0%#/########",
    ),
    "ssn": ("1##-%#-%###", "4##-%#-%###", "5##-#%-###%"),
    "iban": (
        "DE!! #### #### #### #### ##",
        "GB!!BANK##############",
        "ES!! #### #### #### #### ####",
    ),
}

# Formats that count as personal data only when a context keyword precedes them.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("%#########", "%##-####", "%## ### ###", "0%#########"),
    "ssn": ("%########", "%## ## ####"),
    "iban": ("FR## #### #### #### ####",),
    "birthdate": ("0%/1#/19##", "2#.0%.19##", "%.%.200#", "19##-0%-2#", "200#-1#-0%"),
}

_NEGATIVE_TEMPLATES = (
    "%.#.####.%##",
    "%#.#.%####.#",
    "978-#-###-#####-#",
    "978##########",
    "16###########",
    "17#################",
    "%###########",
    "%#############",
    "%#####################",
    "0.################",
    "%#.##########",
    "%.###.###.%###",
    "%# ### ###",
    "% ### ### ###",
    "19##-20##",
    "## ## ## ## ## ## ##",
    "1#:2#:3#",
    "^^:^^:^^:^^:^^:^^",
    "%####-####",
    "^^^^^^^^-####-####-####-^^^^^^^^^^^^",
    "^^^^^a##########f^^^^^^^",
    "^^e################b^^^^",
    "^^c#########d^^",
    "~~~~~~ at ~~~~~~~.com",
    "~~~~ at %.##",
    "~~~~~ at ~~~.~~~~",
    "AB##########",
    "XK## #### #### ####",
    "+%.## (#.##",
    "a^^^^^^^^^^^^b##########",
    "##########e^^^^^^^^^^^",
)

# Formats that look like personal data but are negatives after a keyword such as "order" or "version".
_HARD_NEGATIVE_TEMPLATES = (
    "################",
    "####-####-####-####",
    "%##-###-####",
    "%##-##-####",
    "%##.###.####",
)


def _build_cases() -> list[tuple[str, str, tuple[str, ...]]]:
    """Build ``(kind, template, keywords)`` cases. An empty kind marks a negative; an empty keyword means no keyword."""
    no_keyword = ("",)
    cases = [
        ("", template, keywords)
        for template in _NEGATIVE_TEMPLATES
        for keywords in (no_keyword, NEGATIVE_CONTEXT_KEYWORDS)
    ]
    cases += [
        ("", template, NEGATIVE_CONTEXT_KEYWORDS)
        for template in _HARD_NEGATIVE_TEMPLATES
    ]
    for kind, keywords in CONTEXT_KEYWORDS.items():
        cases += [
            (kind, template, words)
            for template in _UNAMBIGUOUS_TEMPLATES.get(kind, ())
            for words in (no_keyword, keywords)
        ]
        for template in _AMBIGUOUS_TEMPLATES.get(kind, ()):
            cases += [
                (kind, template, keywords),
                ("", template, no_keyword),
                ("", template, NEGATIVE_CONTEXT_KEYWORDS),
            ]
    return cases


def _pick_by_hash(options: Column, *salts: Column | str) -> Column:
    salt_cols = (lit(salt) for salt in salts)
    return options[pmod(xxhash64("id", "seed", *salt_cols), size(options)).cast("int")]


def _fill_template(template: Column, salt: str) -> Column:
    charsets = str_to_map(
        lit(
            ",".join(
                f"{wildcard}:{charset}" for wildcard, charset in _WILDCARDS.items()
            )
        )
    )
    chars = transform(
        split(template, ""),
        lambda char, idx: coalesce(
            _pick_by_hash(split(charsets[char], ""), salt, idx), char
        ),
    )
    return array_join(chars, "")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of ``(text, spans)``, where each span has ``kind``, ``start`` and ``end``."""
    cases = split(
        lit(
            "\n".join(
                "\t".join([kind, template, "|".join(keywords)])
                for kind, template, keywords in _build_cases()
            )
        ),
        "\n",
    )
    df = (
        spark.range(count)
        .withColumn("seed", lit(seed))
        .withColumn("parts", split(_pick_by_hash(cases, "case"), "\t"))
    )
    df = df.withColumns(
        {
            "value": _fill_template(expr("parts[1]"), "value"),
            "cue": _pick_by_hash(split(expr("parts[2]"), r"\|"), "cue"),
        }
    )

    zero_filled = translate("value", "?!", "00")
    luhn_digit = (10 - luhn_remainder(zero_filled)) % 10
    iban_digits = format_string("%02d", 98 - iban_remainder(zero_filled))
    prefix = _fill_template(
        _pick_by_hash(
            lit(["", "~~~~ ~~~ ", "~~~~~~~, ~~ ", "~~~~~.\n", "~~~ ~~~~~ (", "~~ | "]),
            "in",
        ),
        "words",
    )
    keyword_phrase = concat(
        "cue", _pick_by_hash(lit([" ", ": ", " is ", " no. ", " ~~~ ~~ ", "="]), "link")
    )
    df = df.withColumns(
        {
            "value": replace(
                replace("value", lit("?"), luhn_digit.cast("string")),
                lit("!!"),
                iban_digits,
            ),
            "before": concat(
                prefix,
                when(
                    col("cue") != "", _fill_template(keyword_phrase, "more")
                ).otherwise(""),
            ),
        }
    )

    suffixes = ["", ".", ", ~~~~ ~~", " ~~~~~ ~~~", ") ~~~", "!\n~~~~~~", " | ~~~"]
    is_personal = expr("parts[0] <> ''")
    suffix_options = when(is_personal, lit(suffixes)).otherwise(
        lit(4 * suffixes + [f" {unit}" for unit in UNITS[1:]])
    )
    span = expr(
        "struct(parts[0] AS kind, length(before) AS start, length(before) + length(value) AS end)"
    )
    return df.select(
        concat(
            "before",
            "value",
            _fill_template(_pick_by_hash(suffix_options, "ending"), "after"),
        ).alias("text"),
        F.filter(array(span), lambda _: is_personal).alias("spans"),
    )
