"""A plain-Python statement of the dictionary matching and redaction rules, used
in tests as the brute-force version."""

import regex

TOKEN = regex.compile(r"(^\s+|[\p{L}\p{M}\p{Nd}]+|[^\p{L}\p{M}\p{Nd}\s])(\s*)")
PLACEHOLDER = {"ORG": " <Orginazation> ", "NORP": " <Nationalities> ", "GPE": " <Location> ",
               "LANGUAGE": " <LANGUAGE> ", "PERSON": " <Name> "}


def tokens(text):
    return [(m.group(1), m.group(2), m.start(1)) for m in TOKEN.finditer(text)]


def build(entries):
    """entries: (entry_id, phrase, label) -> {token tuple: (label, trimmed phrase)}"""
    best = {}
    for eid, phrase, label in entries:
        t = regex.sub(r"^\s+|\s+$", "", phrase)
        key = tuple(x[0] for x in tokens(t))
        if key and (key not in best or eid < best[key][0]):
            best[key] = (eid, label, t)
    return {k: (v[1], v[2]) for k, v in best.items()}


def matches(text, d):
    """[(first token index, n tokens, label, phrase)] leftmost-longest."""
    toks = tokens(text)
    words = [t[0] for t in toks]
    longest = max((len(k) for k in d), default=0)
    out, i = [], 0
    while i < len(toks):
        hit = None
        for n in range(min(longest, len(toks) - i), 0, -1):
            key = tuple(words[i:i + n])
            if key in d:
                hit = (i, n) + d[key]
                break
        if hit:
            out.append(hit)
            i += hit[1]
        else:
            i += 1
    return toks, out


def redact(text, d):
    if text is None:
        return None
    toks, ms = matches(text, d)
    label_at = {}
    for i, n, label, _ in ms:
        for j in range(i, i + n):
            label_at[j] = (label, j == i)
    out = []
    for j, (tok, ws, _) in enumerate(toks):
        lab = label_at.get(j)
        if lab is None or lab[0] not in PLACEHOLDER:
            out.append(tok + ws)
        elif lab[0] == "PERSON":
            if lab[1]:
                out.append(PLACEHOLDER["PERSON"])
        else:
            out.append(PLACEHOLDER[lab[0]])
    return "".join(out)


def tags(text, d):
    if not text:
        return []
    toks, ms = matches(text, d)
    label_at = {}
    for i, n, label, _ in ms:
        for j in range(i, i + n):
            label_at[j] = (label, "B" if j == i else "I")
    return [(tok, ws, *label_at.get(j, (None, "O"))) for j, (tok, ws, _) in enumerate(toks)]


def spans(text, d):
    """[(start, length, label, phrase)] of the matches."""
    if not text:
        return []
    toks, ms = matches(text, d)
    out = []
    for i, n, label, phrase in ms:
        start = toks[i][2]
        last = toks[i + n - 1]
        out.append((start, last[2] + len(last[0]) - start, label, phrase))
    return out
