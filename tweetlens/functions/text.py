"""Text-cleaning column expressions.

Every step is a native Spark SQL expression (``regexp_replace``, ``rlike``,
``regexp_extract_all``, ``filter``), so cleaning runs inside the JVM, in
whole-stage code generation where Spark supports it, on batch tables and streams
alike. Matches are deleted, not replaced by a space, so their neighbours fuse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character entities removed by the first cleaning step: &lt; &gt; &amp; &quot; and
# any chain of them in this fixed order, plus a bare "&;". Nothing is decoded.
ENTITY_PATTERN = r"&(lt)?(gt)?(amp)?(quot)?;"

# Links: "http:" or "https:" followed by the narrow set of URL characters below.
# Case-sensitive, so "HTTP://" and "www." stay.
URL_PATTERN = r"https?:[/.,!?a-zA-Z0-9]*"

# Mentions: "@" followed by ASCII letters, digits, "_" and "-".
MENTION_PATTERN = r"@[a-zA-Z0-9_-]*"

# A run of three or more of one ASCII lower-case letter.
REPEAT_PATTERN = r"([a-z])\1{2,}"

# Tokens: maximal runs of ASCII letters, digits and "_" (Java's \w without the
# Unicode flag).
TOKEN_PATTERN = r"\w+"

# Spark's default English stop-word list (StopWordsRemover, "english"): 181 words,
# in the order Spark ships them.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him "
    "his himself she her hers herself it its itself they them their theirs themselves "
    "what which who whom this that these those am is are was were be been being have "
    "has had having do does did doing a an the and but if or because as until while "
    "of at by for with about against between into through during before after above "
    "below to from up down in out on off over under again further then once here "
    "there when where why how all any both each few more most other some such no nor "
    "not only own same so than too very s t can will just don should now i'll you'll "
    "he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's "
    "she's it's we're they're i've we've you've they've isn't aren't wasn't weren't "
    "haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't "
    "mustn't can't couldn't cannot could here's how's let's ought that's there's "
    "what's when's where's who's why's would"
).split()


def _flag(condition: Column) -> Column:
    """0/1 integer flag that stays null when the text is null."""
    return condition.cast("int")


def strip_entities(text: Column) -> Column:
    """Delete the lt, gt, amp and quot entities in one left-to-right pass."""
    return F.regexp_replace(text, ENTITY_PATTERN, "")


def strip_urls(text: Column) -> Column:
    """Delete http: and https: links by the narrow link pattern."""
    return F.regexp_replace(text, URL_PATTERN, "")


def has_mention(text: Column) -> Column:
    """1 when the text contains '@', 0 when not, null for null text."""
    return _flag(text.contains("@"))


def strip_mentions(text: Column) -> Column:
    """Delete '@' and the run of handle characters that follows it."""
    return F.regexp_replace(text, MENTION_PATTERN, "")


def has_repeat(text: Column) -> Column:
    """1 when some ASCII lower-case letter occurs three or more times in a row."""
    return _flag(text.rlike(REPEAT_PATTERN))


def collapse_repeats(text: Column) -> Column:
    """Shrink each run of three or more of one lower-case letter to one letter."""
    return F.regexp_replace(text, REPEAT_PATTERN, "$1")


def has_exclamation(text: Column) -> Column:
    """1 when the text contains an ASCII '!'."""
    return _flag(text.contains("!"))


def tokenize(text: Column) -> Column:
    """Lower-case the text and return its runs of ASCII word characters, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def remove_stop_words(words: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words (compared ignoring case), keeping order and duplicates."""
    stop = [w.lower() for w in stop_words]
    return F.filter(words, lambda w: ~F.lower(w).isin(stop))
