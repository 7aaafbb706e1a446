"""Normalize text to a template: lowercase words, with typed placeholders for numbers, names and units."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER, NAME, UNIT = PLACEHOLDERS = "<number>", "<name>", "<unit>"

# Code point ranges of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
# A token is a run of letters in a spaced script, one letter in an unspaced script, a number with separators, or a unit symbol.
_TOKEN_ALTERNATIVES = (
    r"[a-z[\p{L}\p{M}&&[^"
    + _UNSPACED_SCRIPT_RANGES
    + r"]]]+|\p{L}\p{M}*|[0-9]+(?:[.,][0-9]+){0,8}|\p{N}+|[%°\p{Sc}]"
)
# The negative lookahead skips the most common separators without trying each alternative.
_TOKEN_PATTERN = f"(?![ ,.])(?:{_TOKEN_ALTERNATIVES})"

_NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

_UNIT_SYMBOLS = """
% ° $ € £ ¥ ₹ mm cm m km ft yd mi mg g kg oz lb lbs ml l gal ms sec min h hr hrs mph kph kb mb gb
""".split()
_IRREGULAR_UNITS = (
    "inch inches foot feet percent celsius fahrenheit yen penny pence".split()
)
# These units also match in the plural, with a trailing "s".
_UNIT_WORDS = """
millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre hectare
milligram gram kilogram ton tonne ounce pound milliliter liter millilitre litre cup pint quart gallon
second minute hour day week month year degree volt watt joule calorie byte cent dollar euro rupee
""".split()
_UNITS = [
    *_UNIT_SYMBOLS,
    *_IRREGULAR_UNITS,
    *_UNIT_WORDS,
    *(word + "s" for word in _UNIT_WORDS),
]

# Words that are capitalized only at the start of a sentence and should not be treated as names.
_SENTENCE_OPENERS = """
the an this that these those each every all some any no there here he she it we you they his her its our your their my
what which who whom whose when where why how is are was were do does did has have had can could should would
and but or if so then as at by for from in of on to with after before since while because
given find let suppose assume calculate compute determine solve show prove explain write choose
""".split()


def tokenize(text: Column) -> Column:
    """Split text into tokens, preserving case and dropping punctuation and whitespace."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def template_token(token: Column) -> Column:
    """Map a token to its placeholder, or lowercase it. Names start with an uppercase letter followed by a lowercase one."""

    def mask_number_or_unit(word: Column, default: Column) -> Column:
        is_number = word.between("0", ":") | word.isin(_NUMBER_WORDS)
        return (
            F.when(is_number, NUMBER).when(word.isin(_UNITS), UNIT).otherwise(default)
        )

    lower = F.lower(token)
    is_name = ~lower.isin(_SENTENCE_OPENERS) & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
    return F.when(lower == token, mask_number_or_unit(token, token)).otherwise(
        mask_number_or_unit(lower, F.when(is_name, NAME).otherwise(lower))
    )
