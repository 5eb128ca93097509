"""Small corpora made up for the tests, and plain restatements of what operators return."""

import random
from collections import Counter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_words(rng, n, stems=("ka", "lo", "mi", "ter", "un", "dra", "sel", "po")):
    return ["".join(rng.choices(stems, k=rng.randint(1, 4))) for _ in range(n)]


def corpus(seed=1, size=120):
    """Documents with copies, edited copies, shared passages, and odd rows: null, empty, blank
    and very long texts, repeated rows, a repeated id, and null ids and sources."""
    rng = random.Random(seed)
    passage = invented_words(rng, 60)
    texts = []
    for k in range(size):
        words = invented_words(rng, rng.randint(1, 200))
        if k % 5 == 1:
            words = texts[-1].split()
            for _ in range(rng.randint(0, 6)):
                if words:
                    words[rng.randrange(len(words))] = "edited"
        if k % 7 == 2:
            words[len(words) // 2 : len(words) // 2] = passage
        texts.append(" ".join(words) + ("\nShared line of the site." if k % 3 == 0 else ""))
    texts += [None, "", " \t\n", "one", "two words", texts[3], "x " * 30_000, "Ünï cödé ßtraße 日本 " * 5]
    rows = [(k, t, "en", f"s{k % 3}" if k % 11 else None, len(t or "")) for k, t in enumerate(texts)]
    return [*rows, rows[5], (7, texts[8], None, "s1", None), (None, texts[9], "en", None, 3)]


def words_of(text):
    return (text or "").encode().split()


def covered_words(texts, window):
    """For each text, which words a window covers that starts in two places or more."""
    count = Counter(tuple(w[k : k + window]) for w in map(words_of, texts) for k in range(len(w) - window + 1))
    out = []
    for words in map(words_of, texts):
        hit = [False] * len(words)
        for k in range(len(words) - window + 1):
            if count[tuple(words[k : k + window])] > 1:
                hit[k : k + window] = [True] * window
        out.append(hit)
    return out


def ngram_set(text, n):
    words = (text or "").encode().lower().split()
    grams = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)}
    return grams or ({tuple(words)} if words else set())


def similarity_classes(rows, n, percent):
    """Each row's least reachable id, comparing all pairs."""
    sets = [ngram_set(text, n) for _, text in rows]
    least = [i for i, _ in rows]
    changed = True
    links = [
        (a, b)
        for a in range(len(rows))
        for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(x for x in (least[a], least[b]) if x is not None)
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return [(len(s), low) for s, low in zip(sets, least)]
