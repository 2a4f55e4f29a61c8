"""Find licence texts in documents by patience alignment."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.llm.common import PLAIN_BYTES, utf8
from tenantscope.llm.license_texts import LICENSE_NAMES, LICENSE_TEXTS, UNVERSIONED

FOUND = "array<struct<license:string,coverage:double,start:int,end:int>>"
FOUND_ARROW = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))


#: After these words, and any of the others, the name of a licence says what a text is under.
STATES = frozenset(b"under terms subject governed license licenses identifier".split())
BETWEEN = frozenset(b"the a an this terms and conditions of to by either".split())
#: Between the names of several licences that a text is under.
FURTHER = frozenset(b"or and license international unported generic universal later the a any version at your option".split())


def split_words(text: bytes) -> list[bytes]:
    """Runs of letters and digits, A-Z lower-cased, with the American spelling of "licence"."""
    return text.translate(PLAIN_BYTES).replace(b"licence", b"license").split()


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, ordered by their first number, whose second numbers increase too."""
    tops: list[int] = []
    last: list[int] = []
    previous = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        previous[i] = last[pile - 1] if pile else -1
        tops[pile:pile + 1], last[pile:pile + 1] = [b], [i]
    chain, i = [], last[-1] if last else -1
    while i >= 0:
        chain.append(pairs[i])
        i = previous[i]
    return chain[::-1]


def align(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """Places in text and template of the words that correspond, in order.

    Words that both have once are anchors, as far as they come in the same order.
    The gaps between anchors are aligned in the same way.  In a gap without anchors,
    equal words at its start and end correspond.
    """
    matched, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        in_text, in_template = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {word: i for i, word in enumerate(template[b:b_end], b) if in_template[word] == 1}
        anchors = longest_increasing([(i, place[word]) for i, word in enumerate(text[a:a_end], a)
                                      if word in place and in_text[word] == 1])
        for i, j in anchors:
            matched.append((i, j))
            gaps.append((a, i, b, j))
            a, b = i + 1, j + 1
        if anchors:
            gaps.append((a, a_end, b, b_end))
    return sorted(matched)


def align_around(text: list[bytes], template: list[bytes], at: int, place: int) -> list[tuple[int, int]]:
    """As ``align``, with word ``at`` of the text held to word ``place`` of the template.

    Equal words on both sides of it correspond first, so a copy is found whole even
    next to others.  Each side is tried with about as many words as the template has
    there, so an edited copy is not mixed up with its neighbours, and with twice as many.
    """
    before, after = place, len(template) - place - 1
    left = max(([(first + i, j) for i, j in align(text[first:at], template[:place])]
                for first in (max(0, at - before - before // 4 - 1), max(0, at - 2 * before - 20))), key=len)
    right = max((align(text[at + 1:at + 1 + n], template[place + 1:]) for n in (after + after // 4 + 1, 2 * after + 20)), key=len)
    return [*left, (at, place), *((at + 1 + i, place + 1 + j) for i, j in right)]


class Template:
    """Words of a licence text, and the places from and up to which each stretch in braces reaches."""

    def __init__(self, license_name: str, text: str):
        self.license, self.words, self.required = license_name, [], []
        for i, part in enumerate(re.split(r"[{}]", text)):
            start = len(self.words)
            self.words += split_words(part.encode())
            if i % 2 and len(self.words) > start:
                self.required.append((start, len(self.words)))
        self.needed = frozenset(word for start, end in self.required for word in self.words[start:end])
        self.places = defaultdict(list)
        for i, word in enumerate(self.words):
            self.places[word].append(i)

    def candidates(self, places: dict[bytes, list[int]], min_coverage: float) -> list[tuple[int, int]]:
        """Places in text and template of equal words, of which every copy covered enough has one; none if there can be no copy.

        A required word is in every copy.  Otherwise a copy lacks at most ``spare``
        words, so one of any ``spare + 1`` is in it.  Those that the text uses least are taken.
        """
        if not self.needed <= places.keys():
            return []
        used = lambda word: (len(places.get(word, ())), word)
        spare = len(self.words) - ceil(min_coverage * len(self.words) - 1e-9)
        if sum(max(0, len(at) - len(places.get(word, ()))) for word, at in self.places.items()) > spare:
            return []
        if self.required:
            place = min((i for start, end in self.required for i in range(start, end)), key=lambda i: used(self.words[i]))
            return [(at, place) for at in places.get(self.words[place], ())]
        found = []
        for word in sorted(self.places, key=used):
            found += [(at, place) for at in places.get(word, ()) for place in self.places[word]]
            spare -= len(self.places[word])
            if spare < 0:
                break
        return sorted(found)

    def identified(self, matched: list[tuple[int, int]]) -> bool:
        """Whether the text has all required stretches, each without other words between."""
        at = {place: i for i, place in matched}
        return all(at.get(place) == at.get(start, -1) + place - start for start, end in self.required for place in range(start, end))


class Names:
    """What licences are called, to be looked up in a text."""

    def __init__(self, names: dict[str, list[str]]):
        self.names = {tuple(split_words(name.encode())): license_name for license_name, called in names.items() for name in called}
        self.ids = {tuple(split_words(license_name.encode())): license_name for license_name in names}
        self.longest = max(map(len, [*self.names, *self.ids]), default=0)
        self.words = frozenset(word for name in self.names for word in name) - BETWEEN - STATES

    def at(self, words: list[bytes], i: int, names: dict[tuple[bytes, ...], str]) -> tuple[str, int] | None:
        """The longest name that starts at word ``i``, and its end."""
        for n in range(min(self.longest, len(words) - i), 0, -1):
            if found := names.get(tuple(words[i:i + n])):
                return found, i + n
        return None

    def stated(self, words: list[bytes], places: dict[bytes, list[int]]) -> Iterator[tuple[str, int, range]]:
        """Each licence that the text says it is under, where it says so, and the words of the name."""
        for state in STATES:
            for start in places.get(state, ()):
                # In "GNU General Public License (GPL)" the word is part of a name.
                if state == b"license" and start and words[start - 1] in self.words:
                    continue
                i = start + 1
                while i < len(words) and words[i] in BETWEEN:
                    i += 1
                names = self.ids if state == b"identifier" else self.names
                while found := self.at(words, i, names):
                    name, end = found
                    yield name, start, range(i, end)
                    start = i = end
                    while i < len(words) and words[i] in FURTHER:
                        i += 1
                    if not {b"or", b"and"} & set(words[end:i]):
                        break
                    start = i


def find_licenses(text: bytes, templates: list[Template], vocabulary: frozenset[bytes],
                  min_coverage: float, names: Names | None = None) -> list[dict]:
    """Each licence found in the text, with the best coverage of one of its templates and the words it spans.

    Each template is aligned around all its ``candidates``.  Of licences found in the
    same words, such as one that is part of another, the one with most words counts.  One
    without its version is left out where the text has it with a version too.
    """
    words = split_words(text)
    places = defaultdict(list)
    for i, word in enumerate(words):
        if word in vocabulary:
            places[word].append(i)
    found = [(name, 1.0, start, at[-1] + 1, at) for name, start, at in names.stated(words, places)] if names else []
    for known in templates:
        done = -1
        for at, place in known.candidates(places, min_coverage):
            if at < done:
                continue
            matched = align_around(words, known.words, at, place)
            coverage, start, end = len(matched) / len(known.words), matched[0][0], matched[-1][0] + 1
            # Words strewn over a long stretch are no licence.
            if coverage >= min_coverage and known.identified(matched) and len(matched) >= min_coverage * (end - start) / 2:
                done = end if coverage == 1 else done
                found.append((known.license, coverage, start, end, [i for i, _ in matched]))
    best: dict[str, dict] = {}
    owner: dict[int, str] = {}
    for name, coverage, start, end, at in sorted(found, key=lambda f: (-len(f[4]), -f[1], f[2], f[0])):
        if 2 * sum(owner.get(i, name) != name for i in at) <= len(at):
            owner.update((i, name) for i in at if i not in owner)
            if coverage > best.get(name, {"coverage": 0})["coverage"]:
                best[name] = {"license": name, "coverage": coverage, "start": start, "end": end}
    for name in UNVERSIONED & best.keys():
        if any(other.startswith(f"{name}-") and other[len(name) + 1].isdigit() for other in best):
            del best[name]
    return sorted(best.values(), key=lambda found: (-found["coverage"], found["start"] - found["end"], found["license"]))


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, min_coverage: float = 0.8,
                  text_col: str = "text", names: dict[str, list[str]] | None = None) -> DataFrame:
    """Add ``licenses`` to every row of ``docs``: what was found, best covered first, longest of equals.

    Each entry has the ``license``, its ``coverage`` (share of the template's words
    found in order) and the words from ``start`` to ``end`` that it spans.  Words are runs of letters
    and digits, A-Z lower-cased.  Stretches of a template in braces must be found whole, whatever the coverage.

    A text that says it is under a licence by one of its ``names`` covers it fully.  Without
    ``templates`` and ``names``, those of common licences are looked for.

    * NULL and empty texts have none.  Long texts are read whole.
    * A column ``licenses`` of ``docs`` is replaced; rows are judged alone.
    """
    if templates is None and names is None:
        templates, names = LICENSE_TEXTS, LICENSE_NAMES
    templates, called = templates or {}, Names(names or {})
    known = [Template(name, text) for name, texts in templates.items() for text in texts]
    vocabulary = frozenset(word for template in known for word in template.words) | STATES
    scan = F.arrow_udf(lambda texts: pa.array([find_licenses(t, known, vocabulary, min_coverage, called) for t in texts.to_pylist()], FOUND_ARROW), FOUND)
    return docs.withColumn("licenses", scan(utf8(F.col(text_col))))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best covered licence of every row of ``documents``, its coverage and place, and all licences found."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    best = F.get("licenses", F.lit(0))
    return scan_licenses(docs).select(
        "doc_id", best["license"].alias("license"), best["coverage"].alias("coverage"), best["start"].alias("start_word"),
        best["end"].alias("end_word"), F.transform("licenses", lambda found: found["license"]).alias("licenses"))
