"""Stop words, used to distinguish natural-language prose from lists, labels and noise."""

# The most common articles, prepositions, conjunctions, pronouns and auxiliary verbs of each language.
STOP_WORDS_BY_LANGUAGE = {
    "de": "aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für "
    "hat ich im in ist mit nach nicht noch oder sich sie sind so um und von vor war wie wir wird zu zum zur",
    "en": "a about an and are as at be been but by can for from had has have he her his i if in is it its not "
    "of on or she so that the their there they this to was we were which who will with would you",
    "es": "a al como con de del el en es esta este fue ha la las le lo los más no o para pero por que se sin "
    "sobre son su sus un una y ya",
    "fr": "à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous on ou par pas "
    "plus pour que qui sa se ses son sont sur un une vous",
}

STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
