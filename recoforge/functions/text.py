"""Text expressions: word tokens, stop words and HTML entity decoding."""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of two or more Unicode letters, digits or
# underscores; one-character runs are skipped.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# English stop words dropped from tag text before weighting: articles,
# pronouns, prepositions, conjunctions, auxiliary and modal verbs and other
# function words. Content words are deliberately absent, so a genre or
# theme name is never dropped except for its joining words such as "of".
ENGLISH_STOP_WORDS = (
    "a about above after again against all almost alone along already also although always "
    "am among an and another any anyhow anyone anything anyway anywhere are around as at "
    "be became because become becomes been before beforehand behind being below beside "
    "besides between beyond both but by can cannot could did do does doing done down during "
    "each either else elsewhere enough etc even ever every everyone everything everywhere "
    "except few for former formerly from further had has have having he hence her here "
    "hereafter hereby herein hers herself him himself his how however i ie if in indeed into "
    "is it its itself just latter latterly least less many may me meanwhile might mine more "
    "moreover most mostly much must my myself neither never nevertheless next no nobody none "
    "noone nor not nothing now nowhere of off often on once one only onto or other others "
    "otherwise our ours ourselves out over own per perhaps please rather same several she "
    "should since so some somehow someone something sometime sometimes somewhere still such "
    "than that the their theirs them themselves then thence there thereafter thereby "
    "therefore therein thereupon these they this those though through throughout thru thus "
    "to together too toward towards under until up upon us very via was we well were what "
    "whatever when whence whenever where whereafter whereas whereby wherein whereupon "
    "wherever whether which while whither who whoever whole whom whose why will with within "
    "without would yet you your yours yourself yourselves"
).split()


def strip(text: Column) -> Column:
    """``text`` without white space of any kind at either end."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def word_tokens(text: Column) -> Column:
    """Array of lower-case word tokens of ``text`` (null text gives an empty array)."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def content_tokens(text: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Word tokens of ``text`` without stop words, in text order, repeats kept."""
    if not stop_words:
        return word_tokens(text)
    stop = F.array(*[F.lit(w) for w in sorted(set(stop_words))])
    return F.filter(word_tokens(text), lambda t: ~F.array_contains(stop, t))


def decode_basic_entities(text: Column) -> Column:
    """Decode the two entities the catalog export leaves in names."""
    return F.replace(F.replace(text, F.lit("&#039;"), F.lit("'")), F.lit("&amp;"), F.lit("&"))


ENTITY = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"


# All named entities and their characters as one text, which Spark turns into a map once.
_NAMED_ENTITIES = "\x02".join(f"&{name}\x01{char}" for name, char in html5.items() if name.endswith(";"))


def _character(entity: Column) -> Column:
    """The character of one entity; an unknown entity stays as it is."""
    named = F.str_to_map(F.lit(_NAMED_ENTITIES), F.lit("\x02"), F.lit("\x01"))
    digits = F.regexp_replace(entity, "[&#;]", "")
    is_hex = F.lower(F.substring(digits, 1, 1)) == "x"
    code = F.when(is_hex, F.conv(F.substring(digits, 2, 6), 16, 10)).otherwise(digits).try_cast("int")
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    return F.when(F.startswith(entity, F.lit("&#")), F.when(valid, char).otherwise(entity)).otherwise(
        F.coalesce(F.element_at(named, entity), entity))


def decode_html_entities(text: Column) -> Column:
    """Decode numeric entities and the whole public set of named ones, each once."""
    found = F.transform(F.regexp_extract_all(text, F.lit(ENTITY), 0), _character)
    decoded = F.zip_with(F.split(text, ENTITY, -1), found,
                         lambda between, char: F.concat(between, F.coalesce(char, F.lit(""))))
    return F.when(F.contains(text, F.lit("&")), F.array_join(decoded, "")).otherwise(text)
