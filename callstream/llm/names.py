"""Personal names and street addresses, by a linear-chain conditional random field over the words around a hint.

A capitalised word alone is no sign of a person, so the field only decodes the words
near a hint: a common given name, a form of address or a word for a street. Names and
streets themselves need not be known; the field tells them by shape and neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache

import numpy as np

from callstream.llm import crf
from callstream.llm.spans import Span

NAME, ADDRESS, OUTSIDE = "name", "address", "outside"
REACH = 60  # characters before and after a hint whose words are decoded

# Common given names in English, German, French and Spanish.
GIVEN = frozenset(
    "Anna Maria Peter Thomas Michael John James Robert David William Richard Joseph Charles Mary Patricia Jennifer Linda Elizabeth "
    "Barbara Susan Jessica Sarah Karen Lisa Nancy Daniel Matthew Anthony Mark Paul Steven Andrew Kevin Brian George Emma Olivia "
    "Sophia Emily Laura Julia Hans Klaus Jürgen Wolfgang Stefan Andreas Christian Martin Matthias Sabine Monika Petra Ursula Claudia "
    "Katharina Jean Pierre Jacques François Michel Philippe Nicolas Marie Nathalie Isabelle Sylvie Catherine Sophie Claire José Juan "
    "Antonio Manuel Carlos Luis Miguel Javier Carmen Ana Isabel Dolores Pilar Teresa Lucía Elena".split()
)
# Forms of address and phrases that come before a name.
BEFORE_NAME = frozenset("mr mrs ms miss dr prof herr frau monsieur madame señor señora don doña dear sincerely regards".split())
STREETS = frozenset("Street Road Avenue Lane Boulevard Drive Platz Rue Calle Avenida Plaza".split())
STREET_ENDS = ("straße", "strasse", "gasse", "str")
HINTS = GIVEN | STREETS | {form.capitalize() for form in BEFORE_NAME}
CAPITALISED = re.compile("[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+")
WORD = re.compile(r"\S+")
SPACE = re.compile(r"\s")
EDGES = "\"'([{<|=:;,.!?)]}>"

# Lines made up for training: [kind words] is personal data, all else is not.
LABELLED = (
    "we met [name Anna Schmidt] in the hall", "the letter came from [name Peter Novak] last week", "ask [name Maria] about the key",
    "signed by [name John P. Carver] in ink", "Dear [name Mrs Holloway], thank you", "Dear [name Thomas], the parcel is here",
    "then [name Mr. Okafor] left the room", "a call for [name Dr. Lindqvist] at noon", "[name Herr Baumgartner] wohnt hier", "mit [name Frau Yilmaz] gesprochen",
    "[name Claire Dubois] wrote the report.", "It was [name Susan] who called.", "talk to [name Carlos Ruiz Ortega] today", "her friend [name Emily Stone] and [name David Marsh] came",
    "avec [name Monsieur Lefebvre] hier", "la casa de [name Juan Pereira] es grande", "regards, [name Laura Whitcomb]", "by [name Robert van Houten], who knew",
    "she lives at [address 221 Baker Street] in town", "send it to [address 14 Mill Road] please", "deliver to [address 7 Old Harbour Lane], please", "at [address 1200 Sunset Boulevard] tonight",
    "wohnt in der [address Hauptstraße 12] seit Jahren", "Adresse: [address Lindenstrasse 4a], Hinterhof", "das Haus [address Gartenstr. 88] ist leer", "near [address 35 Park Avenue] we met",
    "habite au [address 12 rue Lepic] depuis", "vive en [address Calle Mayor 5] desde", "visit [name Paul Ferris] at [address 9 Station Road] soon", "[name Nancy Dole], [address 31 Elm Street], phoned",
    "down the Street we went", "the Road was long and dark", "on Wall Street prices fell", "Road works in May and June", "a Drive through the hills", "Lane closed on Monday",
    "St. Mary is a church", "Don is short for it, he said", "Mark the place and go on", "Mark all that apply.", "[name James] said nothing.", "In the end [name Elena] came home.", "[name Brian] and [name Teresa] agreed.", "George Street is old", "in San Juan it rained", "Dear customer, the shop is open",
    "Dear all, thank you", "the Prof said no", "rue the day he came", "la rue est longue et noire", "die Straße ist lang", "The Avenue of the old town", "Carmen is an opera in Paris",
    "the Dr was late", "Dear Sir or Madam, we write", "Plaza and hotel were full", "Version 2 of Drive 3 was sold", "He took Highway 5 and the Road to Rome",
)


def _core(word: str) -> tuple[int, int]:
    start = len(word) - len(word.lstrip(EDGES))
    return start, max(start, len(word.rstrip(EDGES)))


def _kind(word: str) -> str:
    """What a word looks like, without the punctuation around it."""
    core = word[slice(*_core(word))]
    if not core:
        return "none"
    if core.lower() in BEFORE_NAME:
        return "address form"
    if core in GIVEN:
        return "given"
    if core in STREETS or core == "rue" or core.rstrip(".").endswith(STREET_ENDS):
        return "street"
    if core[0].isdigit():
        return "number" if len(core) <= 5 else "long number"
    if core[0].isupper():
        return "initial" if len(core) == 1 else "title" if core[1:].islower() or "-" in core else "capitals"
    return "small"


def _features(words: list[str]) -> list[list[str]]:
    kinds = ["edge", "edge", *map(_kind, words), "edge", "edge"]
    rows = []
    for at, word in enumerate(words):
        before2, before, own, after, after2 = kinds[at : at + 5]
        ends = at > 0 and words[at - 1][-1] in ".!?:" and before not in ("address form", "initial", "street")
        pause = at > 0 and words[at - 1][-1] in ",;"
        core = word[slice(*_core(word))].lower()
        rows.append([
            "bias", f"own:{own}", f"before:{before}>{own}", f"after:{own}>{after}", f"around:{before}>{own}>{after}", f"before2:{before2}>{before}>{own}",
            f"after2:{own}>{after}>{after2}", f"opens:{ends}:{own}", f"pause:{pause}:{own}", f"stops:{word[-1] in '.,;:!?'}:{own}:{after}",
            *([f"word:{core}"] if own in ("street", "address form", "given") else []),
        ])
    return rows


def _hints(text: str) -> list[int]:
    """Where a hint stands; ``rue`` is the only one in small letters, and comes before a capitalised word."""
    return [
        m.start() for m in CAPITALISED.finditer(text)
        if (word := m[0]) in HINTS or word.endswith(STREET_ENDS) or text.startswith("rue ", m.start() - 4 if m.start() > 3 else len(text))
    ]


def _stretches(text: str) -> list[list[tuple[int, int]]]:
    """The words near hints, as runs of neighbouring words."""
    near: list[list[int]] = []
    for hint in _hints(text):
        if near and hint - REACH <= near[-1][1]:
            near[-1][1] = hint + REACH
        else:
            near.append([max(0, hint - REACH), hint + REACH])
    stretches = []
    for begin, end in near:
        if begin and not text[begin - 1].isspace():  # not from the middle of a word
            begin = next((m.start() for m in SPACE.finditer(text, begin, end - REACH)), begin)
        words = []
        for m in WORD.finditer(text, begin):
            if m.start() > end:
                break
            words.append(m.span())
        stretches.append(words)
    return stretches


@cache
def train(labelled: Sequence[str] = LABELLED) -> crf.ChainModel:
    """Train the field from lines that mark names and addresses as ``[kind words]``."""
    sequences, tags = [], []
    for line in labelled:
        words, kinds = [], []
        for kind, marked, plain in re.findall(r"\[([a-z]+) ([^\]]+)\](?=\S*)|([^\[]+)", line):
            glued = plain and words and not plain[0].isspace()
            new = (marked or plain).split()
            if glued:  # punctuation behind a marked word
                words[-1] += new.pop(0)
            words += new
            kinds += [kind or OUTSIDE] * len(new)
        sequences.append(_features(words))
        tags.append(kinds)
    return crf.train(sequences, tags, OUTSIDE)


def find_names(texts: list[str], model: crf.ChainModel) -> list[list[Span]]:
    """Names and addresses of each text, in order."""
    stretches = [(at, words) for at, text in enumerate(texts) for words in _stretches(text)]
    scores = [np.stack([model.scores(names) for names in _features([texts[at][a:b] for a, b in words])]) for at, words in stretches]
    found: list[list[Span]] = [[] for _ in texts]
    for (at, words), path in zip(stretches, model.decode(scores)):
        text, before = texts[at], 0
        for (start, end), label in zip(words, path):
            a, b = _core(text[start:end])
            if label and a < b:
                spans = found[at]
                if before == label and spans:
                    spans[-1] = spans[-1]._replace(end=start + b)
                else:
                    spans.append(Span(model.labels[label], start + a, start + b, False))
            before = label
    return [[span for span in spans if _complete(text, span)] for text, spans in zip(texts, found)]


def _complete(text: str, span: Span) -> bool:
    """An address has a house number, and a name a given name or a form of address in or before it."""
    if span.kind == ADDRESS:
        return any(map(str.isdigit, text[span.start : span.end]))
    return text.endswith("Dear ", 0, span.start) or not HINTS.isdisjoint(CAPITALISED.findall(text, span.start, span.end))
