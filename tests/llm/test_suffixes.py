import random

from thermoguard.llm.suffixes import suffix_array


def test_equals_sorting():
    rng = random.Random(8)
    texts = [b"", b"a", b"aaaa", b"abab" * 9, b"banana", b"mississippi" * 3, bytes(range(256)) * 2, b"\x00\xff\x00"]
    texts += [bytes(rng.choices(b"abc"[: rng.randint(1, 3)], k=rng.randint(1, 60))) for _ in range(2000)]
    for t in texts:
        assert suffix_array(t) == sorted(range(len(t)), key=lambda i: t[i:]), t
