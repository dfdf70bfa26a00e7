"""Shared lines, spelling variants and token alignment against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from bisect import bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from cabflow.llm import alignment, lines, spelling

SCHEMA = "doc_id long, text string, n long, n_lines string, word string, block string, id string"
FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not os.path.exists(os.path.join(FOLDER, "piece_bpe_32k.model")), reason="no tokenizer files")
ODD = [None, "", " ", "\n\n", "  \n x", "a▁b c", "<|endoftext|> <s> x", "é ü 日本 ß!", "a\0b c  d ", "tab\t and  more\n end",
       "it's 12,000  spaces   here ", "lineline" * 3 + "\n" + "Ünïcode wörds, très étrange × ÷"]


def frame(spark, texts):
    """One row per text, with extra columns named like those that operators use."""
    return spark.createDataFrame([(i, t, 1, "x", "y", "z", "w") for i, t in texts], SCHEMA).repartition(4)


def test_shared_lines_equal_brute_force(spark):
    rng = random.Random(5)
    pool = ["  The same Notice on many pages  ", "the same notice on many pages", "É is kept as it is in lines", "é is kept as it is in lines",
            "short", "", "exactly twenty chars", "just nineteen chars", "\tunder two documents only\r"]
    texts = [(i, "\n".join(rng.choice(pool[:8]) if rng.random() < 0.5 else f"own line {rng.random()} of a text"
                           for _ in range(rng.randint(1, 9)))) for i in range(60)]
    texts += [(100 + i, t) for i, t in enumerate(ODD)] + [(7, "other text of an id\n" + pool[0]), (8, texts[8][1]),
                                                         (200, pool[8]), (201, pool[8] + "\n" + pool[8]), (None, pool[0])]
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            if i is not None:
                holders[key(line)].add(i)
    want = Counter()
    for i, text in texts:
        own = (text or "").split("\n")
        gone = [len(key(x)) >= 20 and i is not None and len(holders[key(x)]) >= 3 and i != max(holders[key(x)]) for x in own]
        want[i, None if text is None else "\n".join(x for x, g in zip(own, gone) if not g), len(own), sum(gone), "y"] += 1
    found = lines.drop_shared_lines(frame(spark, texts))
    assert Counter((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"], r["word"]) for r in found.collect()) == want
    assert sum(n for (_, _, _, gone, _), n in want.items() if gone) > 20
    assert lines.drop_shared_lines(frame(spark, texts).limit(0)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    letters = "abcdeéÿÀz"
    base = ["".join(rng.choice(letters) for _ in range(rng.randint(5, 9))) for _ in range(60)] + ["q" * 3000]
    words = []
    for w in base:
        words += [w] * rng.choice([30, 150])
        for _ in range(12):
            at, new = rng.randrange(len(w)), rng.choice(letters)
            words += [rng.choice([w[:at] + w[at + 1:], w[:at] + new + w[at:], w[:at] + new + w[at + 1:], w.replace("a", "A")])] * rng.randint(1, 12)
    rng.shuffle(words)
    texts = [(i, rng.choice([" ", ", ", "\n1"]).join(words[i::50])) for i in range(50)] + [(100 + i, t) for i, t in enumerate(ODD)]
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    n = Counter(lower(w) for _, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [o for o in n if abs(len(o) - len(w)) <= 1 and one_edit(w, o)] for w in n}
    form = {w: min(near[w], key=lambda o: (-n[o], o)) for w in n if near[w] and max(n[o] for o in near[w]) >= 5 * n[w]}
    want = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        want[w] = (form.get(w), root, n[w], len(near[w]), n.get(form.get(w)))
    monkeypatch.setattr(spelling, "TILE_WORDS", 7)  # many tiles in a block
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.group_variants(frame(spark, texts)).collect()}
    assert found == want and len(form) > 50
    assert spelling.group_variants(frame(spark, texts).limit(0)).count() == 0


@pytest.fixture(scope="module")
def aligner():
    return alignment.PieceAligner(os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model"))


def invented(rng: random.Random, words: int) -> str:
    return "".join("".join(rng.choice("aeioustrnlé") for _ in range(rng.randint(1, 9))) + rng.choice([" ", ", ", ". ", "  ", "\n"])
                   for _ in range(words))


def whole_text_tokens(aligner, text: str | None):
    """Tokens of both tokenizers from whole texts, with their first and last byte; empty if they are not the text's bytes."""
    if not text:
        return [], []
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    decode = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters)}
    a = [(i, bytes(decode[c] for c in aligner.a.id_to_token(i))) for i in aligner.a.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode())
         for i in aligner.b.encode(text) for p in [aligner.b.id_to_piece(i)]]
    spans = []
    for tokens in (a, b):
        if b"".join(t for _, t in tokens) != (" " + text).encode():
            return [], []
        ends = np.cumsum([len(t) for _, t in tokens])
        spans.append([(i, e - len(t), e) for (i, t), e in zip(tokens, ends)])
    return spans


@needs_tokenizers
@pytest.mark.parametrize("chunk_bytes", [40, 1 << 16])
def test_alignment_equals_brute_force(spark, aligner, chunk_bytes):
    rng = random.Random(3)
    texts = list(enumerate(ODD + [invented(rng, rng.randint(1, 60)) for _ in range(40)] + ["x" * 500 + " y", invented(rng, 4000)]))
    texts.append(texts[-1])
    spans = [whole_text_tokens(aligner, t) for _, t in texts]
    links = []
    for a, b in spans:  # no token of these texts shares bytes with more than 600 others
        ends = [e for *_, e in b]
        links.append([(i, j) for i, s, e in a for at in [bisect_right(ends, s)]
                      for j, s2, e2 in b[at:at + 600] if s < e2 and s2 < e])
    count = Counter(x for one in links for x in one)
    best = defaultdict(int)
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    want = Counter()
    for (doc, _), (a, b), own in zip(texts, spans, links):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        ends = [[e for *_, e in x] for x in (a, b)]
        groups = ";".join("|".join(",".join(str(i) for i, *_ in x[bisect_right(e, low):bisect_right(e, high)])
                                   for x, e in zip((a, b), ends)) for low, high in zip([0, *cuts], cuts))
        want[doc, len(a), len(b), len(cuts), len(own), sum(count[x] == best[x[1]] for x in own), sum(count[x] for x in own),
             groups and hashlib.sha256(groups.encode()).hexdigest()] += 1
    files = aligner_files()
    found = alignment.align_texts(frame(spark, texts), *files, chunk_bytes=chunk_bytes).collect()
    assert Counter(map(tuple, found)) == want
    assert alignment.align_texts(frame(spark, texts).limit(0), *files).count() == 0


def aligner_files():
    return os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@needs_tokenizers
def test_fragments_compose_in_any_order(aligner):
    rng = random.Random(9)
    for text in [*filter(None, ODD), *(invented(rng, 50) for _ in range(20)), "word" * 60 + " end"]:
        whole = aligner.text(text)
        for size in (5, 17, 64):
            parts = [aligner.fragment(*r) for r in alignment.byte_ranges(text, size)]
            if whole is None:
                assert None in parts
                continue
            while len(parts) > 1:
                at = rng.randrange(len(parts) - 1)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            assert parts[0].whole() == whole


@needs_tokenizers
def test_pieces_encoded_together_are_those_encoded_alone(aligner):
    rng = random.Random(5)
    pieces = list({p for t in [*filter(None, ODD), invented(rng, 500), "end "] for p in alignment.pieces_of(t)})
    alone = {p: tokens and alignment.close(*tokens) for p, tokens in zip(pieces, aligner.tokens(pieces))}
    assert dict(aligner.aligned(pieces)) == alone and "" in alone
