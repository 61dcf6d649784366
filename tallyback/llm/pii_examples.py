"""Synthetic labelled sentences for training the PII model when no annotated text is available."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    get,
    lit,
    lpad,
    pmod,
    replace,
    sequence,
    size,
    split,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tallyback.llm.columns import bind_once
from tallyback.llm.pii_candidates import is_card_number, is_iban

# Characters to sample for each format placeholder. A "?" is replaced with a valid check digit instead.
_ALPHABETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "*": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
}

_NEUTRAL_PREFIXES = "|it was |see |and then |: "
_NON_PII_PREFIXES = "order |invoice no. |ISBN |SKU: |serial number |version |build |ticket |item |ref. |total "

# Each template is (PII kind, prefixes, value formats). An empty kind marks a hard negative.
_EXAMPLE_TEMPLATES = (
    (
        "email",
        f"{_NEUTRAL_PREFIXES}|mail |write to ",
        "~~~~ [at] ~~~~~ [dot] org|~~.~~~~~(at)~~~~~~.com|~~~## (at) ~~~ (dot) de",
    ),
    (
        "ip",
        f"{_NEUTRAL_PREFIXES}|IP |client ",
        "2001:db8:%%%%:%%:%%%%:%%%:%%%%:%%%%|2001:db8::%%%:%%%%|fe80::%%%%:%%%:%%%%",
    ),
    ("card", f"{_NEUTRAL_PREFIXES}|card ", "4###.####.####.###?|5###.####.####.###?"),
    (
        "card",
        "card number |Visa: |Kreditkarte |carte |tarjeta ",
        "4### #### #### ####|5###############|4###-####-####-####",
    ),
    (
        "phone",
        _NEUTRAL_PREFIXES,
        "(###) ###-####|###-###-####|(0##) #### ####|0# ## ## ## ##",
    ),
    (
        "phone",
        "phone: |call me on |Tel. |mobile |fax |téléphone ",
        "###-####|##########|###.###.####|0### ######|+## ### ###",
    ),
    ("ssn", _NEUTRAL_PREFIXES, "###-##-####"),
    (
        "ssn",
        "SSN |social security number: |taxpayer id ",
        "###-##-####|#########|### ## ####",
    ),
    (
        "iban",
        f"{_NEUTRAL_PREFIXES}|IBAN ",
        "DE?? #### #### #### #### ##|FR??#######################|GB?? BANK #### #### #### ##",
    ),
    (
        "iban",
        "IBAN: |account |Konto ",
        "DE## #### #### #### #### ##|ES######################",
    ),
    (
        "birth_date",
        "born on |date of birth: |DOB |geboren am |née le ",
        "19##-0#-1#|1#.0#.19##|#/2#/200#",
    ),
    (
        "secret",
        "token = \"|api_key=|password: |Bearer |the secret is |secret_key: '",
        f"{'%' * 32}|{'%' * 40}|{'%' * 64}|#{'*' * 23}|~~_#{'*' * 35}",
    ),
    (
        "",
        f"{_NEUTRAL_PREFIXES}|{_NON_PII_PREFIXES}",
        "#######|#########|##########|#############|################|978-#-###-#####-#",
    ),
    (
        "",
        f"{_NEUTRAL_PREFIXES}|{_NON_PII_PREFIXES}",
        "19##-20##|## ### ###|###.###.###|#### #### #### ####|## ## ##|#.##.3##.####|+#.##",
    ),
    (
        "",
        _NON_PII_PREFIXES,
        "###-###-####|###-##-####|###-####|0### ######|AB##############",
    ),
    (
        "",
        f"{_NEUTRAL_PREFIXES}|dated |published on |since ",
        "20##-0#-1#|19##-0#-1#|1#.0#.19##|#/2#/200#|1#:3#:0#|XY## #### ####",
    ),
    (
        "",
        f'{_NEUTRAL_PREFIXES}|commit |sha256: |checksum = "|id=',
        f"{'%' * 32}|{'%' * 40}|{'%' * 64}|%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%|~~~~/~~~~~~/20##/~~~~-~~~~~|a::b",
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` with labelled PII ``spans``, deterministically for a given seed."""

    def choose(options: Column, *salts: Column) -> Column:
        return get(
            options, pmod(xxhash64("id", lit(seed), *salts), size(options)).cast("int")
        )

    def render(pattern: Column, salt: str) -> Column:
        alphabets = create_map(
            *(lit(part) for entry in _ALPHABETS.items() for part in entry)
        )

        def sample_char(placeholder: Column, i: Column) -> Column:
            return choose(
                split(
                    coalesce(try_element_at(alphabets, placeholder), placeholder), ""
                ),
                lit(salt),
                i,
            )

        return array_join(transform(split(pattern, ""), sample_char), "")

    template = choose(
        array(*(lit(list(template)) for template in _EXAMPLE_TEMPLATES)), lit("family")
    )
    prefix, value_format = (
        choose(split(col("family")[index], r"\|"), lit(index)) for index in (1, 2)
    )
    parts = (
        spark.range(count, numPartitions=4)
        .withColumn("family", template)
        .select(
            col("family")[0].alias("kind"),
            concat(render(lit("~~~~~ ~~ ~~~~~~~ "), "opening"), prefix).alias("before"),
            bind_once(render(value_format, "value"), _fill_check_digits).alias("value"),
            render(
                choose(lit(["", ".", ", ~~~", " ~~~~ ~~", '" ~~~']), lit("ending")),
                "closing",
            ).alias("after"),
        )
    )
    span_expr = "named_struct('kind', kind, 'start', length(before), 'end', length(before) + length(value))"
    return parts.selectExpr(
        "concat(before, value, after) AS text",
        f"if(kind = '', array(), array({span_expr})) AS spans",
    )


def _fill_check_digits(value: Column) -> Column:
    def find_first_valid(placeholder: str, is_valid) -> Column:
        numbers = sequence(lit(0), lit(10 ** len(placeholder) - 1))
        digits = transform(
            numbers, lambda number: lpad(number.cast("string"), len(placeholder), "0")
        )
        candidates = transform(
            digits, lambda check_digits: replace(value, lit(placeholder), check_digits)
        )
        return get(F.filter(candidates, is_valid), 0)

    return (
        when(value.contains("??"), find_first_valid("??", is_iban))
        .when(value.contains("?"), find_first_valid("?", is_card_number))
        .otherwise(value)
    )
