"""Generate synthetic filler text for the built-in models' training examples."""

from random import Random

_CONSONANTS = "bcdfghjklmnpqrstvwxzßçñ" + "dhlnrstt" * 3
_VOWELS = "aeiou" * 6 + "yäéóü"
_COMMON_WORDS = (
    "the of and to in a is that at for with on as by it from this de la und der".split()
)


def word(random: Random) -> str:
    """Generate a random lowercase word."""
    if random.random() < 0.3:
        return random.choice(_COMMON_WORDS)
    charsets = random.choices(
        (_CONSONANTS, _VOWELS), (3, 2), k=2 + int(random.expovariate(0.25))
    )
    return "".join(map(random.choice, charsets))


def random_phrase(random: Random, min_words: int, max_words: int) -> str:
    """Generate a random phrase with its first letter capitalised."""
    return " ".join(
        word(random) for _ in range(random.randint(min_words, max_words))
    ).capitalize()


def random_sentences(random: Random, max_count: int) -> str:
    """Generate between one and `max_count` random sentences."""
    return " ".join(
        random_phrase(random, 1, 18) + "." for _ in range(random.randint(1, max_count))
    )
