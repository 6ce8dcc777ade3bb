"""Made-up documents in invented languages for the corpus operators' tests."""

from __future__ import annotations

import random

SOUNDS = {
    "en": "the th er ing ou sh wh and ly ght ow ee ck",
    "de": "der sch ung ei ich keit zu ß ü ö pf tz ach",
    "nl": "het een ij oe aa cht van sch oo uw lijk ui",
    "fr": "le eau ai é è ou ment que ç tion aux oi",
    "es": "el ción ado que ll ñ ó rr ar mente ez ía",
}


def prose(lang: str, words: int, rng: random.Random) -> str:
    """Sentences and lines of invented words; every second one is short and common."""
    sounds = SOUNDS[lang].split()
    out = []
    for k in range(words):
        word = sounds[rng.randrange(3)] if k % 2 else "".join(rng.choices(sounds, k=rng.randint(2, 4)))
        out.append(word.capitalize() if k % 11 == 0 else word)
        out.append((".\n" if k % 33 == 32 else ". ") if k % 11 == 10 else " ")
    return "".join(out).strip()
