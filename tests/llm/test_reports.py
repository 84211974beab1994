"""Reports over a folder of documents, against plain Python over the same texts."""

import hashlib
import re
from collections import Counter

import pytest

from boxwright.llm import licences, queries

# Made-up texts, names and credentials for these tests only.
PIECES = [
    "the MIT License", "mit-license,", "apache\nlicense", "GNU General Public License", "general public", "Apache  License mit license",
    'PassWord = "abcdefgh12"', "token:short", "api_key='k" + "9" * 20 + "'", "AKIA" + "Q7" * 8, "AKIAshort", "0123456789abcdef" * 3,
    "secret: secret: token=zzzzzzzzz", "é 😀 ü", "# a | b & c %", "same words again here", "\tone\n", "\n\n", "user=ann", "x" * 50,
]
SPECIAL = [None, "", " \n\t ", "license mit", "word " * 60, "same line\nsame line\n\n \nsame line", "😀" * 3 + " AKIA" + "Z" * 12,
           " ".join(f"w{i}" for i in range(200_000)) + " mit license token=abcdefghij"]
SOURCES = ["b", "a", "é", "c", None]


@pytest.fixture(scope="module")
def texts(spark, tmp_path_factory):
    """A folder with documents of five sources, one of them tiny, and their rows."""
    rows = []
    for i in range(300):
        parts = [PIECES[(i * 7 + j * j * (1 + i % 5)) % len(PIECES)] for j in range(1 + i % 23)]
        rows.append((i, " ".join(parts), "en", SOURCES[0 if i % 3 else i % 5], "clash"))
    rows += [(1000 + i, t, None, "d", None) for i, t in enumerate(SPECIAL[:-1])] + [(2000, SPECIAL[-1], "de", "a", "clash")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, secrets string").write.parquet(
        f"{folder}/documents.parquet")
    return folder, {r[0]: r for r in rows}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_mix_meets_capped_targets(spark, texts):
    folder, rows = texts
    size = {i: len(words(r[1])) for i, r in rows.items()}
    held = Counter()
    for i, r in rows.items():
        held[r[3]] += size[i]
    weights = {s: 1 + k % 3 for k, s in enumerate(sorted(held, key=lambda s: (s is None, s or "")))}
    free, left, target = set(held), sum(held.values()), {}
    while True:
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * held[s]}
        if not over:
            target |= share
            break
        target |= {s: 3 * held[s] for s in over}
        left -= sum(3 * held[s] for s in over)
        free -= over
    assert any(target[s] == 3 * held[s] for s in held)
    got = {r.doc_id: r for r in queries.mixed_documents(spark, folder).collect()}
    assert set(got) == set(rows)
    taken = Counter()
    for i, r in got.items():
        source = rows[i][3]
        assert (r["size"], r.source_size) == (size[i], held[source]) and r.target == pytest.approx(target[source])
        assert r.taken <= 3 * size[i]
        taken[source] += r.taken
    for source in held:
        largest = max(size[i] for i in rows if rows[i][3] == source)
        assert abs(taken[source] - target[source]) <= largest, source


def test_named_licences(spark, texts):
    folder, rows = texts
    for r in queries.document_licences(spark, folder).collect():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), rows[r.doc_id][1] or ""))
        places = [(i, label) for phrase, label in (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
                  for i in range(len(own)) if own[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        labels = sorted({label for _, label in places})
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1


def test_own_licence_notices(spark):
    body = "Anyone may bake this bread, and share the bread, as long as the recipe stays with the loaf at all times."
    table = spark.createDataFrame([(0, f"/* {body} */"), (1, "bake this bread as long as"), (2, None)], "doc_id long, text string")
    own = {"bread": ("as long as the recipe stays", body)}
    assert {r.doc_id: r.licences.labels for r in licences.scan_licences(table, templates=own).collect()} == {0: ["bread"], 1: [], 2: []}
    with pytest.raises(ValueError):
        licences.scan_licences(table, templates={"bread": ("no such words", body)})


def test_strong_secrets(spark, texts):
    folder, rows = texts
    patterns = {"assign": r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": r"(AKIA[A-Z0-9]+)", "hex": r"([0-9a-f]+)"}
    least = {"assign": 8, "access": 16, "hex": 32}
    for r in queries.document_secrets(spark, folder).collect():
        spans = [(m.start(), k, m.end(), kind) for k, kind in enumerate(patterns)
                 for m in re.finditer(patterns[kind], rows[r.doc_id][1] or "") if len(m[1]) >= least[kind]]
        counts = Counter(s[3] for s in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(counts[kind] for kind in patterns), r.doc_id
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))


def test_quality_counts(spark, texts):
    folder, rows = texts
    for r in queries.document_quality(spark, folder).collect():
        text = rows[r.doc_id][1] or ""
        own = words(text)
        windows = Counter(zip(own, own[1:], own[2:]))
        repeated = {i + j for i, w in enumerate(zip(own, own[1:], own[2:])) if windows[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)), r.doc_id
        assert r.base_failed == (len(own) < 50 or 100 * len(repeated) > 50 * len(own)) and not (r.base_failed and r.kept)
