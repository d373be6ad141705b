"""A format-preserving keyed permutation, implemented as a SQL expression.

Values are arrays of mixed-radix digits, passed through an alternating Feistel network. Each round
adds a keyed hash of the remaining digits to every second digit, modulo its radix. The hashed digits
are unchanged within the round, so subtraction inverts it and the network is a permutation.
"""

import hashlib
from dataclasses import dataclass, field

from ordermill.functions.sql import literal
from ordermill.llm.frames import let

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel cipher keyed by `secret`. Set `inverse` to decrypt."""

    secret: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: str, radices: str, tweak: str) -> str:
        """Build SQL applying the cipher to the int array `digits`. `tweak` selects the permutation."""
        key = literal(hashlib.sha256(f"{tweak}\n{self.secret}".encode()).hexdigest())
        round_bounds, sign = (
            (f"{_ROUNDS - 1}, 0", "-") if self.inverse else (f"0, {_ROUNDS - 1}", "+")
        )
        fixed_digits = "filter(state, (digit, at) -> at % 2 != pass % 2)"
        round_key = f"sha2(concat({key}, string(pass), string(radices), string({fixed_digits})), 256)"
        shift = (
            "bigint(conv(left(sha2(concat(pass_key, string(at)), 256), 15), 16, 10))"
        )
        new_digit = f"IF(at % 2 = pass % 2, int(pmod(digit {sign} {shift}, radices[at])), digit)"
        round_expr = let(
            "pass_key", round_key, f"transform(state, (digit, at) -> {new_digit})"
        )
        initial_state = f"CAST({digits} AS ARRAY<INT>)"
        network = f"aggregate(sequence({round_bounds}), {initial_state}, (state, pass) -> {round_expr})"
        return let("radices", radices, network)

    def permute_characters(
        self, text: str, alphabets: tuple[str, ...], tweak: str
    ) -> str:
        """Build SQL applying the cipher to `text`, keeping each character within its alphabet.

        Characters outside `alphabets` are preserved and don't affect the result, so 555-0100 and
        555 0100 map to the same digits.
        """
        alphabet_array = f"array({', '.join(map(literal, alphabets))})"
        alphabet_lookup = (
            f"filter({alphabet_array}, alphabet -> contains(alphabet, symbol))[0]"
        )
        new_digits = self.permute(
            "zip_with(sets, symbols, (alphabet, symbol) -> instr(alphabet, symbol) - 1)",
            "transform(sets, alphabet -> length(alphabet))",
            tweak,
        )
        new_symbols = f"zip_with(sets, {new_digits}, (alphabet, image) -> substr(alphabet, image + 1, 1))"
        pattern = literal(f"[{''.join(alphabets)}]")
        symbols = f"regexp_extract_all(original, {pattern}, 0)"
        symbol_alphabets = f"transform(symbols, symbol -> {alphabet_lookup})"
        replacements = let(
            "symbols", symbols, let("sets", symbol_alphabets, new_symbols)
        )
        return let("original", text, replace_matches("original", pattern, replacements))


def replace_matches(text: str, pattern: str, replacements: str) -> str:
    """Build SQL replacing the n-th match of `pattern` in `text` with the n-th replacement."""
    interleaved = f"zip_with(split({text}, {pattern}), {replacements}, (gap, new) -> gap || nvl(new, ''))"
    return f"array_join({interleaved}, '')"
