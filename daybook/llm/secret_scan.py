"""Secrets in texts: those of fixed patterns, and others that a small character network recognises.

Candidates are runs of the characters that credentials consist of.  A convolutional network reads each one
together with the text around it and says how likely it is a secret.  It learns from findings whose kind is
known: credentials that the patterns find after a naming word or prefix in the documents, other candidates of the
documents, and invented credentials of well-known forms put into the documents' own texts.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrow_rows import batches_of, rows_of

#: A naming word with the value assigned to it, an access key, and a run of hexadecimal digits; each with the
#: group that is measured and the least length that it must have.
PATTERNS = {
    "assign": (re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: Those that name what they find, so that it is surely a secret.
NAMED = [PATTERNS["assign"], PATTERNS["access"]]
LEARNED = "learned"
KINDS = [*PATTERNS, LEARNED]

#: What the network judges: runs of value characters with a digit, or with a capital after a small letter.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
MIXED = re.compile(r"[0-9]|[a-z][A-Z]")

#: Characters seen before, inside and after a candidate.  A longer candidate is read in several windows.
BEFORE, INSIDE, AFTER = 20, 40, 8
WINDOW = BEFORE + INSIDE + AFTER
#: Code points that are told apart; all others count as one, and so does the lack of a character.
OTHER, NOTHING = 128, 129

#: Documents in which labelled findings are looked for, chosen by a hash of their ids, and findings taken.
LEARNED_FROM, FINDINGS = 4_000, 3_000
#: The share of known secrets, held out from learning, that must be recognised.
RECALL = 0.98

_WORD = string.ascii_letters + string.digits
_URL_SAFE = _WORD + "-_"
#: Forms of credentials in common use: fixed beginnings, then random characters of an alphabet.
FORMS = [
    [("ghp_", _WORD, 36)],
    [("glpat-", _URL_SAFE, 20)],
    [("sk_live_", _WORD, 24)],
    [("xoxb-", string.digits, 12), ("-", string.digits, 12), ("-", _WORD, 24)],
    [("AIza", _URL_SAFE, 35)],
    [("npm_", _WORD, 36)],
    [("SG.", _URL_SAFE, 22), (".", _URL_SAFE, 43)],
    [("eyJ", _WORD, 33), (".eyJ", _WORD, 60), (".", _URL_SAFE, 43)],
    [("", _WORD + "+/", 40)],
    [("", _WORD, 32)],
    [("", _WORD, 20)],
]
#: Forms of harmless strings that look alike: versions, times, identifiers, file names and addresses.
HARMLESS = [
    [("v", string.digits, 1), (".", string.digits, 2), (".", string.digits, 2), ("-beta.", string.digits, 1)],
    [("20", string.digits, 2), ("-0", "123456789", 1), ("-1", string.digits, 1), ("T1", string.digits, 1), ("-", string.digits, 2)],
    [("get", string.ascii_uppercase, 1), ("", "aeiou", 1), ("", "lmnrst", 1), ("ValueFrom", string.ascii_uppercase, 1), ("ist", string.digits, 1)],
    [("report_", string.digits, 4), ("_final.pdf", "", 0)],
    [("img/photo-", string.digits, 5), (".jpeg", "", 0)],
    [("www.example", string.digits, 2), (".com/path/page", string.digits, 2)],
    [("", string.digits, 16)],
    [("", "0123456789abcdef", 8), ("-", "0123456789abcdef", 4), ("-4", "0123456789abcdef", 3), ("-a", "0123456789abcdef", 3), ("-", "0123456789abcdef", 12)],
]


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find, in code points, by start and then kind."""
    return sorted(
        (m.start(), kind, m.end())
        for kind, (pattern, group, least) in enumerate(PATTERNS.values())
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    )


def other_candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """(start, end) of candidates that no known span touches."""
    at, reached = 0, 0  # spans that start before the candidate, and how far they reach
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reached, at = max(reached, known[at][2]), at + 1
        if reached <= m.start() and MIXED.search(m[0]):
            yield m.span()


def windows_of(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """What the network reads of a candidate: text, and where the candidate's part of it starts and ends."""
    out = []
    for a in range(start, max(end - INSIDE // 2, start + 1), INSIDE // 2):
        b = min(end, a + INSIDE)
        left = max(0, a - BEFORE)
        out.append((text[left : b + AFTER], a - left, b - left))
    return out


def coded(windows: list[tuple[str, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of the windows, aligned at the candidate, and which places lie inside it."""
    codes = np.full((len(windows), WINDOW), NOTHING, dtype=np.int64)
    inside = np.zeros((len(windows), WINDOW), dtype=np.float32)
    for row, mask, (text, a, b) in zip(codes, inside, windows):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        row[BEFORE - a : BEFORE - a + len(points)] = np.minimum(points, OTHER)
        mask[BEFORE : BEFORE + b - a] = 1
    return codes, inside


def _slid(x: np.ndarray, width: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(x, width, axis=1)


class Network:
    """Characters as vectors, one layer of filters over them, the strongest answers in and around the candidate, a weighted sum.

    ``scale`` and ``shift`` turn the sum into a calibrated probability; ``threshold`` is the least one of a secret.
    """

    WIDTH, DEPTH, FILTERS = 5, 10, 32

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        size = self.WIDTH * (self.DEPTH + 1)
        self.letters = rng.normal(0, 0.5, (NOTHING + 1, self.DEPTH)).astype(np.float32)
        self.filters = rng.normal(0, size**-0.5, (size, self.FILTERS)).astype(np.float32)
        self.bias = np.zeros(self.FILTERS, np.float32)
        self.weights = rng.normal(0, 0.1, 3 * self.FILTERS).astype(np.float32)
        self.base = np.zeros(1, np.float32)
        self.scale, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _read(self, codes, inside):
        x = np.concatenate([self.letters[codes], inside[:, :, None]], axis=2)
        columns = _slid(x, self.WIDTH).transpose(0, 1, 3, 2).reshape(len(codes), WINDOW - self.WIDTH + 1, -1)
        answers = np.maximum(columns @ self.filters + self.bias, 0)
        within = inside[:, self.WIDTH // 2 : WINDOW - self.WIDTH // 2, None]
        # the strongest answer inside and outside, and the mean inside
        tops = [(answers * part).argmax(axis=1) for part in (within, 1 - within)]
        strongest = [np.take_along_axis(answers * part, t[:, None], 1)[:, 0] for t, part in zip(tops, (within, 1 - within))]
        mean = (answers * within).sum(axis=1) / within.sum(axis=1)
        return columns, answers, within, tops, np.concatenate([*strongest, mean], axis=1)

    def sums(self, codes: np.ndarray, inside: np.ndarray) -> np.ndarray:
        return self._read(codes, inside)[-1] @ self.weights + self.base

    def probabilities(self, windows: list[tuple[str, int, int]], size: int = 512) -> np.ndarray:
        parts = [self.sums(*coded(windows[i : i + size])) for i in range(0, len(windows), size)]
        return 1 / (1 + np.exp(-np.clip(self.scale * np.concatenate([np.zeros(0), *parts]) + self.shift, -50, 50)))

    def gradients(self, codes: np.ndarray, inside: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean logistic loss, by letters, filters, bias, weights and base."""
        columns, answers, within, tops, pooled = self._read(codes, inside)
        off = (1 / (1 + np.exp(-(pooled @ self.weights + self.base))) - labels) / len(labels)
        back = off[:, None] * self.weights
        n = self.FILTERS
        d = back[:, None, 2 * n :] * within / within.sum(axis=1, keepdims=True)
        for i, (top, part) in enumerate(zip(tops, (within, 1 - within))):
            share = back[:, i * n : (i + 1) * n] * np.take_along_axis(np.broadcast_to(part, answers.shape), top[:, None], 1)[:, 0]
            np.put_along_axis(d, top[:, None], np.take_along_axis(d, top[:, None], 1) + share[:, None], 1)
        d = d * (answers > 0)
        by_filter = np.einsum("npc,npf->cf", columns, d, optimize=True)
        by_column = (d @ self.filters.T).reshape(*d.shape[:2], self.WIDTH, self.DEPTH + 1)[..., : self.DEPTH]
        by_letter = np.zeros_like(self.letters)
        for i in range(self.WIDTH):
            np.add.at(by_letter, codes[:, i : i + d.shape[1]], by_column[:, :, i])
        return [by_letter, by_filter, d.sum(axis=(0, 1)), pooled.T @ off, off.sum(keepdims=True)]

    def fit(self, codes: np.ndarray, inside: np.ndarray, labels: np.ndarray, passes: int = 12, size: int = 128, seed: int = 5) -> None:
        """Adam over shuffled batches."""
        rng = np.random.default_rng(seed)
        weights = [self.letters, self.filters, self.bias, self.weights, self.base]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(passes):
            order = rng.permutation(len(labels))
            for i in range(0, len(order), size):
                at, step = order[i : i + size], step + 1
                for w, g, m, v in zip(weights, self.gradients(codes[at], inside[at], labels[at]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.004 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, codes: np.ndarray, inside: np.ndarray, labels: np.ndarray, recall: float) -> None:
        """Fits the probability's curve on findings that were held out, and takes the highest threshold that keeps the recall."""
        sums = np.concatenate([self.sums(codes[i : i + 512], inside[i : i + 512]) for i in range(0, len(codes), 512)]).astype(float)
        # smoothed targets keep the curve finite where the classes part cleanly
        n, m = labels.sum(), len(labels) - labels.sum()
        target = np.where(labels > 0, (n + 1) / (n + 2), 1 / (m + 2))
        x, curve = np.column_stack([sums, np.ones(len(sums))]), np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ curve, -50, 50)))
            slope = x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
            curve -= np.clip(np.linalg.solve(slope, x.T @ (p - target)), -1, 1)
        self.scale, self.shift = map(float, curve)
        of_secrets = np.sort(1 / (1 + np.exp(-np.clip(x @ curve, -50, 50)))[labels > 0])
        self.threshold = float(of_secrets[int((1 - recall) * len(of_secrets))])


def invented(form: list[tuple[str, str, int]], rng: random.Random) -> str:
    return "".join(start + "".join(rng.choice(letters) for _ in range(n)) for start, letters, n in form)


def labelled_findings(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> list[tuple[str, int, int, int]]:
    """Windows on known findings of up to ``LEARNED_FROM`` documents, each with 1 for a secret or 0.

    Credentials after a naming word or prefix are secrets; candidates that no pattern finds, and numbers, are not.
    """
    order = F.xxhash64(F.col(id_column).cast("string"))
    last = docs.select(order.alias("h")).orderBy("h").limit(LEARNED_FROM).agg(F.max("h")).first()[0]
    if last is None:
        return []

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def findings():
            for (value,) in rows_of(batches):
                known = pattern_spans(value)
                marked = [(*m.span(group), 1) for pattern, group, least in NAMED for m in pattern.finditer(value) if len(m[group]) >= least]
                marked += [(s, e, 0) for s, _, e in known if value[s:e].isdigit()]
                for start, end, secret in [*marked, *((s, e, 0) for s, e in other_candidates(value, known))]:
                    yield from ((*w, secret) for w in windows_of(value, start, end))

        return batches_of(findings(), pa.schema([("seen", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("secret", pa.int32())]))

    found = docs.where((order <= last) & F.col(text).isNotNull()).select(text).mapInArrow(find, "seen string, a int, b int, secret int")
    return [tuple(r) for r in found.distinct().orderBy(F.xxhash64("seen", "a"), "seen", "a", "b").limit(FINDINGS).collect()]


def learn(findings: list[tuple[str, int, int, int]], seed: int = 23) -> Network:
    """A network fitted on findings and invented ones in their surroundings, a quarter held out to calibrate it."""
    rng = random.Random(seed)
    around = [(seen[:a], seen[b:]) for seen, a, b, _ in findings] or [("", "")]
    rows = [((seen, a, b), secret) for seen, a, b, secret in findings]
    for forms, secret in ((FORMS, 1), (HARMLESS, 0)):
        for i in range(1_500):
            before, after = rng.choice(around)
            if rng.random() < 0.5:  # the value itself must tell, not the word before it
                before = re.sub(r"\S*[\s:=\"']*\Z", "", before) + " "
            value = invented(forms[i % len(forms)], rng)
            rows += [(w, secret) for w in windows_of(before + value + after, len(before), len(before) + len(value))]
    rng.shuffle(rows)
    codes, inside = coded([w for w, _ in rows])
    labels = np.array([secret for _, secret in rows], dtype=np.float32)
    held = len(rows) // 4
    network = Network()
    network.fit(codes[held:], inside[held:], labels[held:])
    network.calibrate(codes[:held], inside[:held], labels[:held], RECALL)
    return network


def recognised(texts: list[str], known: list[list[tuple[int, int, int]]], network: Network) -> list[list[tuple[int, int, int]]]:
    """For each text, the spans that the network takes for secrets besides the known ones."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    waiting: list[tuple[int, int, int]] = []
    windows: list[tuple[str, int, int]] = []

    def judge():
        scores = network.probabilities(windows)
        at = 0
        for text, start, end in waiting:
            n = len(windows_of("", start, end))
            # the windows of a long candidate decide together
            if scores[at : at + n].mean() >= network.threshold:
                out[text].append((start, len(PATTERNS), end))
            at += n
        waiting.clear()
        windows.clear()

    for i, text in enumerate(texts):
        for start, end in other_candidates(text, known[i]):
            waiting.append((i, start, end))
            windows += windows_of(text, start, end)
            if len(windows) >= 4096:
                judge()
    judge()
    return out


def find_secrets(docs: DataFrame, network: Network, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``found``, the secrets of every document as structs of ``kind``, ``start`` and ``end``.

    Places count code points, the end excluded; spans are in order of start, then kind.  Kinds are ``assign``,
    ``access`` and ``hex`` for the patterns, and ``learned`` for what only the network recognises.  Texts that are null or
    empty have none.  Whole texts are read, however long.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            known = [pattern_spans(t) for t in texts]
            spans = [sorted(a + b) for a, b in zip(known, recognised(texts, known, network))]
            found = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in x] for x in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "found"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text).mapInArrow(scan, f"doc_id {id_type}, found array<struct<kind string, start long, end long>>")


def secret_report(docs: DataFrame) -> DataFrame:
    """How many secrets of each pattern every document holds, a digest of their places, and all spans as text."""
    found = find_secrets(docs, learn(labelled_findings(docs)))
    spans = F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    base = F.filter(spans, lambda s: ~s.startswith(LEARNED))

    def number(kind: str) -> F.Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(number, PATTERNS)
    return found.select("doc_id", *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(spans, ",").alias("spans"))
