"""Synthetic training data for the PII detector, for corpora without annotated spans.

Each sentence contains one generated value: either PII or a similar-looking hard negative. In a
format string, ``#`` is a random digit, ``~`` a hexadecimal digit, ``?`` a letter, ``*`` any letter
or digit, and ``==`` two valid check digits.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    lpad,
    pmod,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from feedpulse.functions.evaluation import evaluate_once
from feedpulse.llm.pii.candidates import is_card_number, is_iban

_ALPHABETS = {
    "#": string.digits,
    "~": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}

_LONG_NUMBERS = ("#" * 16, "#" * 13, "#### #### #### ####", "####-####-####-####")
_HEX_STRINGS = ("~" * 32, "~" * 40, "~" * 64)
_DATES = ("19##-0#-1#", "2#.0#.19##", "0#/1#/19##", "20##-1#-2#")
_SHORT_NUMBERS = ("###-####", "#" * 10, "### ### ####")
_EMAIL_LIKE_PHRASES = (
    "???? at ???????.???",
    "?? AT ?????.??",
    "????????? at ????.???????.???",
)

# Each entry is (PII kind or None for a hard negative, context prefixes, value formats).
_TEMPLATES = (
    ("email", ("", "mail ", "write to "), ("????.??@?????.???", "???##@????.??")),
    (
        "email",
        ("", "", "contact: ", "correo "),
        (
            "???? [at] ????? [dot] ???",
            "???.???(at)????.??",
            "????? at ???? dot ???",
            "??? @ ????.???",
        ),
    ),
    (
        "email",
        ("", "", "write to "),
        ("????.??? at ???????.???", "???_???? AT ?????.??", "?????## at ????.??.??"),
    ),
    ("email", ("write to ", "mail ", "contact: "), _EMAIL_LIKE_PHRASES),
    (
        "ip",
        ("", "", "server ", "ip "),
        ("1##.##.1##.#", "2~~~:~~~:~~~~::~~", "~~~~:" * 7 + "~~~"),
    ),
    (
        "card",
        ("", "", "card ", "visa: "),
        ("4" + "#" * 13 + "==", "5###.####.####.##==", "4### #### #### ##=="),
    ),
    ("card", ("credit card ", "tarjeta ", "carte no "), _LONG_NUMBERS),
    (
        "phone",
        ("", "", "call ", "tel: ", "fax "),
        (
            "+1 (###) ###-####",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+4# ## #### ####",
        ),
    ),
    (
        "phone",
        ("", "tél. ", "mobil "),
        ("0# ## ## ## ##", "0### #######", "0## #### ####", "0###/######"),
    ),
    ("phone", ("phone ", "call me on ", "móvil: "), _SHORT_NUMBERS),
    ("ssn", ("", "ssn ", "social security no. "), ("1##-##-####", "5##-##-####")),
    ("ssn", ("ssn: ", "taxpayer id "), ("2########", "4## ## ####")),
    (
        "iban",
        ("", "iban ", "konto "),
        ("DE==" + "#" * 18, "FR==" + " ####" * 5 + " ###", "GB==NWBK" + "#" * 14),
    ),
    (
        "secret",
        ('token = "', "api_key: ", "secret=", "password ", "bearer "),
        (*_HEX_STRINGS, "*#" * 12),
    ),
    ("secret", ("", "key "), ("??_????_" + "*#*" * 8, "???_" + "**#" * 12)),
    ("birthdate", ("born ", "date of birth: ", "geboren am ", "née le "), _DATES),
    (None, ("", "it is "), _EMAIL_LIKE_PHRASES),
    (
        None,
        ("", "contact ", "write to "),
        (
            "us at ???????.???",
            "????? at www.?????.???",
            "???? at 1#.##",
            "???## at #.#",
        ),
    ),
    (None, ("", "", "order ", "serial no. ", "ref: "), _LONG_NUMBERS),
    (
        None,
        ("", "", "commit ", "sha256: ", 'checksum = "', "files/"),
        (*_HEX_STRINGS, "~" * 8 + "-~~~~" * 4),
    ),
    (None, ("", "", "on ", "released ", "date: "), _DATES),
    (
        None,
        ("", "ticket ", "item ", "pages "),
        (*_SHORT_NUMBERS, "#" * 9, "19##-20##", "978-#-###-#####-#"),
    ),
    (
        None,
        ("part ", "sku ", "invoice no. "),
        ("###-##-####", "###-###-####", "0### #######"),
    ),
    (
        None,
        ("", "", "at ", "total $", "version "),
        ("##", "####", "1#:##:##", "# ### ###", "###.###.###", "#.##.####"),
    ),
    (
        None,
        ("", "version "),
        ("3##.###.#.###", "1#.#.1####.###", "+#.###", "## ## ## ##", "#####.##"),
    ),
    (
        None,
        ("#. key ", "# authors ", "# token ", "# secret: "),
        ("?" * 16, "?" * 25, "????-" * 4),
    ),
    (
        None,
        ("", "", "in 20## "),
        ("?" * 18 + " ##", "????_??????_?????_## ", "AB##" + "#" * 16),
    ),
)


def generate_training_examples(
    spark: SparkSession, n_examples: int = 6000
) -> DataFrame:
    """Generate sentences as ``text``, annotated with their PII ``spans`` (start, end, kind)."""

    def choose(options: Column, *salt: Column | int) -> Column:
        return options[pmod(xxhash64("id", *map(lit, salt)), size(options))]

    def fill_format(format_string: Column, salt: int) -> Column:
        def fill_symbol(symbol: Column, i: Column) -> Column:
            replacements = (
                when(symbol == placeholder, choose(split(lit(alphabet), ""), salt, i))
                for placeholder, alphabet in _ALPHABETS.items()
            )
            return coalesce(*replacements, symbol)

        return array_join(transform(split(format_string, ""), fill_symbol), "")

    templates = array(
        *(
            struct(
                lit(kind).cast("string").alias("kind"),
                lit(list(prefixes)).alias("leads"),
                lit(list(formats)).alias("formats"),
            )
            for kind, prefixes, formats in _TEMPLATES
        )
    )
    template = col("template")
    raw_value = col("draft")
    kind = col("template.kind")
    openings = lit(["", "????? ?? ", "???, ?????? ???. "])
    closings = lit(["", ".", " ??? ????"])
    valid_values = F.filter(
        transform(
            sequence(lit(0), lit(99)),
            lambda digits: replace(
                raw_value, lit("=="), lpad(digits.cast("string"), 2, "0")
            ),
        ),
        lambda value: when(kind == "iban", is_iban(value)).otherwise(
            is_card_number(value)
        ),
    )
    start, value = length("lead"), col("value")
    span = struct(
        start.alias("start"), (start + length(value)).alias("end"), kind.alias("kind")
    )
    return (
        spark.range(n_examples)
        .withColumn("template", evaluate_once(choose(templates, 0)))
        .withColumn(
            "lead",
            evaluate_once(
                fill_format(concat(choose(openings, 1), choose(template.leads, 2)), 3)
            ),
        )
        .withColumn("draft", evaluate_once(fill_format(choose(template.formats, 4), 5)))
        .withColumn(
            "value",
            evaluate_once(
                when(raw_value.contains("=="), valid_values[0]).otherwise(raw_value)
            ),
        )
        .select(
            concat("lead", value, fill_format(choose(closings, 6), 7)).alias("text"),
            when(kind.isNotNull(), array(span)).otherwise(array()).alias("spans"),
        )
    )
