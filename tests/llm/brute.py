"""Plain versions of the corpus operators' definitions, and documents made up for the tests."""

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: Made-up texts, among them odd ones and made-up credentials.
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e a b c d e a b c d e f", "x\nx\n\nx \n", "É, é. 中文 字\U0001f600 ok", "a  <|endoftext|>b   c\r\n",
    "It's 12 o'clock, they've gone.\n\nSo  what?", "aaaaaaaaaa " * 40, "password: secret: abcdefghij \U0001f600 API_KEY='AAAABBBB.c'",
    "AKIAAAAABBBBCCCC " + "ab" * 20 + " q9Xz7Lm2Kp4Rt8Vw1Yc5Bn3D", "CC-BY-NC. cc by nc cc by nc, x Apache License, Version 2.0",
    "licensed under the GNU General Public License version 3 or é", " ".join(f"word{i}" for i in range(3000)),
    " ".join(f"word{i}" for i in range(3000)), " ".join(f"word{i}" for i in range(2990)) + " another end",
]


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def shingle_set(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def quality_counts(text):
    text = text or ""
    w, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(5)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return PLAIN.findall((text or "").translate(LOWER))
