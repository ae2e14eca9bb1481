"""Synthetic sentences with names and addresses not in any gazetteer, plus similar-looking negative examples."""

import random
from itertools import product

from offerprep.llm.gazetteers import FAMILY_NAMES, GIVEN_NAMES

GIVEN = "Kevin Aisha Mehmet Priya Oksana Thiago Ingrid Kwame Yuki Noor Fiona Dmitri Tobias Anne-Laure Inés".split()
FAMILY = "Murphy Okafor Yilmaz Nair Kovalenko Tanaka O'Brien McAllister Haddad Lindqvist Nguyen Rossi Brandt".split()
NAME_SENTENCES = [
    "My name is {}.",
    "Dear {}, your parcel is late.",
    "Please contact {} for details.",
    "{} signed the form on Monday.",
    "The report was written by {}.",
    "We spoke with {} about the loan.",
    "Kind regards, {}",
    "Later {} said it was fine.",
    "The prize went to {}, who teaches music.",
    "Sehr geehrte Frau {}, danke.",
    "Merci à monsieur {} pour tout.",
    "According to {}, prices rose.",
]
STREETS = {
    "{number} {name} Road": "Maple Harbour Kingsley Orchard",
    "{name}straße {number}, 10115 Altdorf": "Linden Haupt Berg",
    "{name}weg {number}": "Amsel Wiesen Birken",
    "{number} rue de la {name}, 75002 Villeneuve": "Paix Gare Fontaine",
    "{number}, avenue {name}": "Foch Pasteur Carnot",
    "Calle {name} {number}, 28013 Villalba": "Mayor Serrano Nueva",
    "Avenida de la {name}, {number}": "Constitución Libertad",
}
ADDRESS_SENTENCES = [
    "She lives at {} now.",
    "Er wohnt in der {}.",
    "Il habite au {}.",
    "Vive en {} desde mayo.",
    "Bring it to {}.",
]
NON_PII_PHRASES = [
    "Buenos Aires",
    "Machine Learning",
    "Golden Gate",
    "Monday Morning",
    "Privacy Notice",
    "Hong Kong",
    "Red Sea",
    "Supreme Council",
    "Open Source",
    "Middle Ages",
    "Annual Report",
    "Quantum Physics",
]
NEGATIVE_SENTENCES = [
    "It rained in {} all week.",
    "They discussed the {} at length.",
    "{} is a popular topic.",
    "Read more about {} here.",
    "A Short Guide To {} Today",
    "See {} {number} for more.",
    "There are {number} good {} guides.",
    "The order {digits} has shipped.",
    "Its number is {digits} in our books.",
]
# Half of these have no context cue for a person, and three of the hard negatives have a misleading one.
HARD_NAME_SENTENCES = [
    "{} opened the shop at nine.",
    "The keys belong to {}.",
    "Nobody had seen {} since Friday.",
    "It was {} on the phone.",
    "Give the blue folder to {} tomorrow.",
    "{} replied within the hour.",
    "The photo was taken by {}.",
    "I met {} last spring.",
    "Our colleague {} is away.",
    "{}, whose car broke, was late.",
]
HARD_NEGATIVE_SENTENCES = [
    "The trip was paid for by {}.",
    "{} said its profits fell.",
    "{} works well for most.",
    "{} is growing fast.",
    "They compared it with {}.",
    "We stayed in {} for a week.",
    "Prices at {} are high.",
    "The {} story is long.",
    "It lies near {}.",
    "This {} guide is new.",
]


def generate_common_and_unique_names(
    count: int, seed: int = 0
) -> tuple[list[str], list[str]]:
    """Return ``count`` gazetteer names, and ``2 * count`` synthetic names in which no word repeats."""
    rng = random.Random(seed)
    common_names = [
        f"{rng.choice(sorted(GIVEN_NAMES))} {rng.choice(sorted(FAMILY_NAMES))}".title()
        for _ in range(count)
    ]
    vocabulary = [
        "".join(syllables).title()
        for syllables in product("ka zo ri ven tul mi osh".split(), repeat=4)
    ]
    words = rng.sample(vocabulary, 4 * count)
    return common_names, [
        f"{given} {family}" for given, family in zip(words[::2], words[1::2])
    ]


def generate_labeled_sentences(
    count: int,
    seed: int = 0,
    name_templates: list[str] = NAME_SENTENCES,
    negative_templates: list[str] = NEGATIVE_SENTENCES,
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Generate sentences with ground-truth spans, split evenly among names, addresses and negative examples."""
    rng, sentences = random.Random(seed), []
    for _ in range(count // 3):
        street_template = rng.choice(list(STREETS))
        number = rng.randint(1, 199)
        entities = {
            "name": f"{rng.choice(GIVEN)} {rng.choice(FAMILY)}",
            "address": street_template.format(
                name=rng.choice(STREETS[street_template].split()), number=number
            ),
        }
        for (kind, value), templates in zip(
            entities.items(), (name_templates, ADDRESS_SENTENCES)
        ):
            template = rng.choice(templates)
            sentences.append(
                (
                    template.format(value),
                    [(kind, template.index("{"), template.index("{") + len(value))],
                )
            )
        # All these numbers fail the Luhn check.
        digits = f"411111111111111{rng.randint(2, 9)}"
        sentences.append(
            (
                rng.choice(negative_templates).format(
                    rng.choice(NON_PII_PHRASES), number=number, digits=digits
                ),
                [],
            )
        )
    return sentences
