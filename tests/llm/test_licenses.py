"""License templates and phrases against plain regular expressions."""

import random
import re

import pytest

from dugout.llm import licenses
from dugout.llm.license_templates import NAMES, PHRASES, all_templates

TEMPLATES = dict(all_templates())
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MARKUP = re.compile(r"(<<.*?>>)")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def as_pattern(template):
    """The template as a regular expression over words that each end in a space."""
    out = ""
    for item in MARKUP.split(template):
        if item == "<<beginOptional>>":
            out += "(?:"
        elif item == "<<endOptional>>":
            out += ")?"
        elif item.startswith("<<var;"):
            least, most = item[6:-2].split("-")
            out += rf"(?:\S+ ){{{least},{most}}}"
        else:
            out += "".join(re.escape(w) + " " for w in words(item))
    return re.compile(r"(?<!\S)" + out)


PATTERNS = {label: as_pattern(t) for label, t in TEMPLATES.items()}


def plain(template, rng, optional=0.5):
    """A text that the template allows, with made-up names in its replaceable places."""
    out, kept = [], [True]
    for item in MARKUP.split(template):
        if item == "<<beginOptional>>":
            kept.append(kept[-1] and rng.random() < optional)
        elif item == "<<endOptional>>":
            kept.pop()
        elif kept[-1]:
            if item.startswith("<<var;"):
                item = " ".join(["Example"] * rng.randint(*map(int, item[6:-2].split("-"))))
            out.append(item)
    return " ".join(out)


def expected(text):
    own = words(text)
    joined = "".join(w + " " for w in own)
    places = [(m.start(), label) for phrase, label in PHRASES.items() for m in re.finditer(rf"(?<!\S)(?={phrase} )", joined)]
    starts = [joined[:at].count(" ") for at, _ in places]
    base = {label for _, label in places}
    named = base | {label for name, label in NAMES.items() if f" {name} " in " " + joined}
    more = {label for label, pattern in PATTERNS.items() if pattern.search(joined)}
    return (len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(named | more)), 1.0 if more else 0.5 if named else 0.0)


def scanned(spark, texts):
    rows = licenses.license_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [tuple(r)[1:] for r in sorted(rows, key=lambda r: r.doc_id)]


def test_texts_match_plain_expressions(spark):
    rng, texts = random.Random(4), [None, "", "mit-license twice: MIT license", "commit license", "Released under the MIT License."]
    for template in TEMPLATES.values():
        for changes in (0, 0, 1, 2):
            parts = plain(template, rng).split()
            for _ in range(changes):
                at = rng.randrange(len(parts))
                parts[at: at + 1] = rng.choice([[], ["never"], [parts[at]] * 2])
            texts.append("Some notes first. " + " ".join(parts) + " And more.")
    assert scanned(spark, texts) == [expected(t) for t in texts]


def test_a_name_alone_is_no_phrase(spark):
    texts = ["MIT License", "Code under the MIT license, docs under the MIT License.", "CC-BY-NC; Apache License, Version 2.0", "under the MIT"]
    assert [row[:6] for row in scanned(spark, texts)] == [
        (2, 0, None, None, "", "mit"), (10, 2, 1, 6, "mit", "mit,mit-notice"),
        (8, 2, 0, 3, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), (3, 0, None, None, "", "")]


@pytest.mark.parametrize("label", sorted(label for label in TEMPLATES if label.endswith("-text")))
def test_every_mandatory_word_counts(spark, label):
    whole = plain(TEMPLATES[label], random.Random(1), optional=0)
    cut, changed = whole.rsplit(None, 1)[0], whole.rsplit(None, 4)[0] + " may not be used for any commercial purpose"
    got = [label in row[5].split(",") for row in scanned(spark, [whole, whole.upper(), cut, changed])]
    assert got == [True, True, False, False]


def test_variants_are_told_apart(spark):
    texts = [plain(TEMPLATES[label], random.Random(2)) for label in ("bsd-2-text", "bsd-3-text", "gpl-2-text", "gpl-3-text")]
    assert [row[5] for row in scanned(spark, texts)] == ["bsd-2-text", "bsd-3-text", "gpl-2-text", "gpl-3-text"]


def test_repeated_rows_long_texts_and_other_columns(spark):
    text = "word " * 300_000 + plain(TEMPLATES["mit-text"], random.Random(3)) + " tail" * 300_000
    table = spark.createDataFrame([(1, text, "a", 1.0), (1, text, "b", None), (None, None, None, None)],
                                  "doc_id long, text string, labels string, score double")
    rows = licenses.license_labels(table).collect()
    assert sorted((r.doc_id or 0, r.labels, r.score) for r in rows) == [(0, "", 0.0), (1, "mit-text", 1.0), (1, "mit-text", 1.0)]
