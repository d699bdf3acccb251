"""Person name detection by title or known given name, and surrogate name generation."""

from collections import defaultdict
from collections.abc import Iterator, Mapping

import regex

from tallyhouse.llm.pii.shapes import KeyedDice, randomize_preserving_format, script_of

# Common given names in the Latin, Cyrillic and Greek scripts that are not also ordinary words.
_FEMALE_NAMES = """
    alice amelia ana anna barbara camille carmen charlotte claire claudia elena elizabeth emily emma hannah isabel jane
    jennifer jessica julia karen katharina laura linda lisa lucía margaret maria marie mary monika nathalie olivia
    patricia petra sabine sarah sofia sophie susan ursula
    анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна
    αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία
"""
_MALE_NAMES = """
    andreas andrew antonio carlos charles christopher daniel david diego françois george hans henry jacques james javier
    john josé joseph juan jürgen klaus louis manuel matthew michael miguel nicolas oliver pablo paul peter philippe
    pierre richard robert stefan steven thomas william wolfgang
    александр алексей андрей владимир дмитрий иван михаил николай павел сергей
    γεώργιος γιάννης δημήτρης κωνσταντίνος νίκος χρήστος
"""
GIVEN_NAMES = dict.fromkeys(_FEMALE_NAMES.split(), "female") | dict.fromkeys(
    _MALE_NAMES.split(), "male"
)

# Honorifics in English, German, French and Spanish, and gendered surname suffixes.
_TITLES = r"(?:(?:Mrs|Mr|Ms|Mx|Dr|Prof|Mme|Mlle|Srta|Sra|Sr)\.?|Miss|Herrn|Herr|Frau|Monsieur|Madame|Señora|Señor)"
_GENDERED_ENDING = regex.compile(
    r"(?<=\w\w)(?:[оеё]ва?|ина?|[сц]к(?:ий|ая)|[οό]ς|ο[υύ]|[ηή]ς?|[αά]ς?)$"
)

_PART = r"\p{Lu}\p{Ll}++(?:\p{Lu}\p{Ll}++)?+"
_NAME_PART = regex.compile(rf"\b{_PART}\b")
_CAPITALISED = regex.compile(r"\b\p{Lu}\p{L}+")
_TITLE_PREFIX = regex.compile(rf"\b(?:{_TITLES} )++")
_FIRST_PART = regex.compile(rf"(?:\p{{Lu}}\. ){{0,2}}(?:\p{{Lu}}['’])?{_PART}\b")
_FURTHER_PARTS = regex.compile(
    rf"(?:(?:-| (?:\p{{Lu}}\. |van der |van |von )?)(?:\p{{Lu}}['’])?{_PART}\b){{0,3}}"
)
_PERSONAL_MAILBOX = regex.compile(r"(\p{L}++)[._-](\p{L}{2,}+)(?=[0-9]*@)")

# (start, end, kind, value)
Mention = tuple[int, int, str, str]


class PersonNames:
    """Detects person names and maps given names to surrogates. ``genders`` maps lowercase given names to genders."""

    def __init__(self, genders: Mapping[str, str], secret: bytes):
        name_groups = defaultdict(list)
        for name in sorted(
            genders,
            key=lambda name: (KeyedDice(secret, "given_name", name).below(2**64), name),
        ):
            name_groups[script_of(name[0]), genders[name]].append(name)
        if any(len(names) < 2 for names in name_groups.values()):
            raise ValueError("every script and gender needs at least two given names")
        # A keyed cyclic permutation of each group: no name maps to itself, and no two share a surrogate.
        self.successors = {
            name: names[i - 1]
            for names in name_groups.values()
            for i, name in enumerate(names)
        }
        prefixes = "|".join(
            [
                _TITLES,
                *(regex.escape(name.title(), literal_spaces=True) for name in genders),
            ]
        )
        self.hint = rf"(?:{prefixes})[ -](?:\p{{Lu}}|v[ao]n )"

    def find(self, text: str) -> Iterator[Mention]:
        """Yield a mention for each part of a detected name, including standalone occurrences of that part.

        If the text has a name, all known given names are included: an unreplaced one could collide with a surrogate.
        """
        parts = {part.lower() for name in self._full_names(text) for part in name}
        for word in _CAPITALISED.finditer(text) if parts else ():
            if (value := word[0].lower()) in parts or value in self.successors:
                yield self._part(*word.span(), value)

    def split_address(self, text: str, start: int, end: int) -> list[Mention]:
        """Split an email address into name parts and a remainder. Return [] if it doesn't start with a name."""
        name_match = _PERSONAL_MAILBOX.match(text, start, end)
        if not name_match or name_match[1].lower() not in self.successors:
            return []
        parts = [
            self._part(*name_match.span(group), name_match[group].lower())
            for group in (1, 2)
        ]
        return [
            *parts,
            (name_match.end(), end, "email", text[name_match.end() : end].lower()),
        ]

    def _part(self, start: int, end: int, value: str) -> Mention:
        """Build a name part's mention. Surnames use only the stem, to preserve gender suffixes and family ties."""
        if value in self.successors:
            return start, end, "given_name", value
        stem = _GENDERED_ENDING.sub("", value)
        return start, end - len(value) + len(stem), "surname", stem

    def _full_names(self, text: str) -> Iterator[list[str]]:
        def extract_parts(first_part: regex.Match) -> list[str]:
            return _NAME_PART.findall(
                text,
                first_part.start(),
                _FURTHER_PARTS.match(text, first_part.end()).end(),
            )

        for title in _TITLE_PREFIX.finditer(text):
            if first_part := _FIRST_PART.match(text, title.end()):
                yield extract_parts(first_part)
        for word in _NAME_PART.finditer(text):
            if (
                word[0].lower() in self.successors
                and len(set(parts := extract_parts(word))) > 1
            ):
                yield parts


def generate_surname(stem: str, rng: KeyedDice, relaxed: bool) -> str:
    return randomize_preserving_format(stem * (3 if relaxed else 1), rng)
