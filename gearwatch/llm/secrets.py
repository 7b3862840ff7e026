"""Find secrets with one automaton for all rules.

The rules' regular expressions become one nondeterministic automaton, then by
subset construction and minimisation a deterministic one stored as transition
arrays.  One pass over a text's bytes tells which rules match anywhere; their
leftmost, longest spans are then read off with each rule's own automaton.
"""

from __future__ import annotations

import functools
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm.batches import add_columns
from gearwatch.session import read_input

WORD = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
#: kind, pattern, least length of the part that counts (the value of an assignment, else the match).
#: Patterns know literals, [classes], [^classes], groups, |, ?, + and *; "(?i)" ignores ASCII case.
RULES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""", 6),
    ("access", r"AKIA[A-Z0-9]+", 20),
    ("hex", r"[0-9a-f]+", 24),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY( BLOCK)?-----", 0),
    ("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    ("slack", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    ("web_token", r"eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]+", 30),
)
#: What else belongs to a span once its rule's pattern has matched.  A key reaches to its END line, with no other
#: line of dashes between.  Where the END line is cut off, it is the fields and base64 lines that follow, of which the last may be short.
KEY_LINE = "[ \t\r\n\\\"',>|*#]+" + "[A-Za-z0-9+/=]" * 16 + "[A-Za-z0-9+/=]*"
TAILS = {"private_key": "((-?-?-?-?[^-])*-----END [A-Z ]*PRIVATE KEY( BLOCK)?-----"
                        f"|([\r\n]+[A-Za-z-]+: [^\r\n]*)*({KEY_LINE})+([ \t\r\n\\\"',>|*#]+[A-Za-z0-9+/=]+)?)?"}
BASE_KINDS = ("assign", "access", "hex")
VALUE = frozenset((WORD + "+/_.=-").encode())


class Automaton:
    """Nondeterministic automaton of one or more patterns; state 0 is the start."""

    def __init__(self):
        self.steps: list[list[tuple[frozenset[int], int]]] = [[]]
        self.free: list[list[int]] = [[]]
        self.accepts: dict[int, int] = {}

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, pattern: str, rule: int) -> None:
        """Add a pattern whose end accepts ``rule``."""
        self.any_case = pattern.startswith("(?i)")
        self.rest = list(pattern.removeprefix("(?i)"))[::-1]
        self.accepts[self._choice(0)] = rule

    def _choice(self, start: int) -> int:
        ends = [self._sequence(start)]
        while self.rest and self.rest[-1] == "|":
            self.rest.pop()
            ends.append(self._sequence(start))
        out = self.state()
        for end in ends:
            self.free[end].append(out)
        return out

    def _sequence(self, at: int) -> int:
        while self.rest and self.rest[-1] not in "|)":
            begin = self.state()
            self.free[at].append(begin)
            end = self._atom(begin)
            at = self.state()
            self.free[end].append(at)
            mark = self.rest[-1] if self.rest else ""
            if mark and mark in "?*+":
                self.rest.pop()
                if mark in "?*":
                    self.free[begin].append(at)
                if mark in "*+":
                    self.free[end].append(begin)
        return at

    def _atom(self, begin: int) -> int:
        char = self.rest.pop()
        if char == "(":
            end = self._choice(begin)
            self.rest.pop()
            return end
        chars, others = {char}, False
        if char == "[":
            chars, others = set(), self.rest[-1] == "^"
            if others:
                self.rest.pop()
            while (char := self.rest.pop()) != "]":
                if self.rest[-1] == "-" and self.rest[-2] != "]":
                    self.rest.pop()
                    chars |= {chr(c) for c in range(ord(char), ord(self.rest.pop()) + 1)}
                else:
                    chars.add(char)
        if self.any_case:
            chars |= {x for c in chars for x in (c.lower(), c.upper())}
        end, symbols = self.state(), frozenset("".join(chars).encode())
        self.steps[begin].append((frozenset(range(256)) - symbols if others else symbols, end))
        return end

    def closure(self, states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


def compile_rules(patterns: list[str], anywhere: bool) -> tuple[list[list[int]], list[int]]:
    """Transition rows and accepted-rule bit masks of the smallest deterministic automaton.

    State 0 is the start.  ``anywhere`` lets a match begin at every byte;
    otherwise the last state is dead.
    """
    nfa = Automaton()
    for rule, pattern in enumerate(patterns):
        nfa.add(pattern, rule)
    start = nfa.closure([0])
    index, todo, table = {start: 0}, [start], []
    while todo:
        states = todo.pop(0)
        moves: list[set[int]] = [set() for _ in range(256)]
        for s in states | (start if anywhere else frozenset()):
            for symbols, to in nfa.steps[s]:
                for b in symbols:
                    moves[b].add(to)
        known: dict = {}
        row = []
        for targets in map(frozenset, moves):
            if targets not in known:
                closed = nfa.closure(targets) | (start if anywhere else frozenset())
                if closed not in index:
                    index[closed] = len(index)
                    todo.append(closed)
                known[targets] = index[closed]
            row.append(known[targets])
        table.append(row)
    masks = [sum({1 << nfa.accepts[s] for s in states if s in nfa.accepts}) for states in index]
    # Merge states that accept alike and lead to alike states, until nothing splits any more.
    block, size = [sorted(set(masks)).index(m) for m in masks], 0
    while size != len(set(block)):
        size = len(set(block))
        names: dict = {}
        block = [names.setdefault((block[i], *(block[t] for t in row)), len(names)) for i, row in enumerate(table)]
    first = {b: i for i, b in reversed(list(enumerate(block)))}
    return [[block[t] for t in table[first[b]]] for b in range(size)], [masks[first[b]] for b in range(size)]


@functools.cache
def rule_tables(rules=RULES):
    """The combined automaton and each rule's own; compiled once and sent to the tasks."""
    return compile_rules([p for _, p, _ in rules], anywhere=True), [
        compile_rules([p + TAILS.get(kind, "")], anywhere=False) for kind, p, _ in rules]


class SecretScanner:
    """All rules' automata and the scan of one text."""

    def __init__(self, tables=None, rules=RULES):
        self.rules = rules
        (rows, self.masks), self.single = tables or rule_tables(rules)
        # Every state is its own row, so a step is a single index.
        self.rows: list[list] = [[] for _ in rows]
        for row, targets in zip(self.rows, rows):
            row.extend(self.rows[t] for t in targets)
        for row, mask in zip(self.rows, self.masks):
            row.append(mask)

    def matching_rules(self, raw: bytes) -> int:
        """Bit mask of the rules that match somewhere, from one pass over the bytes."""
        state, found = self.rows[0], 0
        for b in raw:
            state = state[b]
            found |= state[256]
        return found

    def spans(self, raw: bytes, rule: int) -> list[tuple[int, int]]:
        """Leftmost, longest matches that don't overlap, as byte offsets; too short ones are dropped."""
        kind, _, least = self.rules[rule]
        rows, masks = self.single[rule]
        dead = next((i for i, row in enumerate(rows) if not masks[i] and set(row) == {i}), -1)
        opens = bytes(b for b in range(256) if rows[0][b] != dead)
        found, at, size = [], 0, len(raw)
        mark = raw.translate(bytes(1 if b in opens else 0 for b in range(256)))
        while (at := mark.find(1, at)) >= 0:
            state, here, end = 0, at, -1
            while here < size and (state := rows[state][raw[here]]) != dead:
                here += 1
                if masks[state]:
                    end = here
            if end < 0:
                at += 1
                continue
            start = end
            if kind == "assign":
                # The value follows the first sign after the keyword, with blanks and a quote between.
                start = min(i for i in (raw.find(b":", at), raw.find(b"=", at)) if i >= 0) + 1
                while raw[start] not in VALUE:
                    start += 1
            if end - (start if kind == "assign" else at) >= least:
                found.append((at, end))
            at = end
        return found

    def scan(self, text: str) -> list[tuple[int, int, int]]:
        """(start, end, rule) of every secret in code points, by start and then by rule."""
        raw = text.encode()
        mask = self.matching_rules(raw)
        found = sorted((s, r, e) for r in range(len(self.rules)) if mask >> r & 1 for s, e in self.spans(raw, r))
        if len(raw) == len(text):
            return [(s, e, r) for s, r, e in found]
        out, at, points = [], 0, 0
        for s, r, e in found:
            points, at = points + len(raw[at:s].decode()), s
            out.append((points, points + len(raw[s:e].decode()), r))
        return out


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, an array of kind, start and end (code points, end exclusive)."""

    tables = rule_tables()

    def make():
        scanner = SecretScanner(tables)
        return lambda texts: [[[{"kind": RULES[r][0], "start": s, "end": e} for s, e, r in scanner.scan(t)] for t in texts]]

    return add_columns(docs, make, "secrets array<struct<kind:string,start:long,end:long>>")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[secret]``; a null text stays null."""

    tables = rule_tables()

    def make():
        scanner = SecretScanner(tables)

        def mask(text):
            parts, at = [], 0
            for start, end, _ in scanner.scan(text):
                if start >= at:
                    parts += [text[at:start], "[secret]"]
                at = max(at, end)
            return "".join([*parts, text[at:]])
        return lambda texts: [[mask(t) for t in texts]]

    masked = add_columns(docs, make, "_masked string")
    return masked.withColumn("text", F.when(F.col("text").isNotNull(), F.col("_masked"))).select(*docs.columns)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""

    tables = rule_tables()

    def make():
        scanner = SecretScanner(tables)
        base = [i for i, rule in enumerate(RULES) if rule[0] in BASE_KINDS]

        def digest(texts):
            rows = []
            for text in texts:
                found = scanner.scan(text)
                joined = lambda spans: ",".join(f"{RULES[r][0]}:{s}:{e}" for s, e, r in spans)
                own = [x for x in found if x[2] in base]
                rows.append((*(sum(r == i for _, _, r in own) for i in base), hashlib.sha256(joined(own).encode()).hexdigest(), joined(found)))
            return list(zip(*rows))
        return digest

    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    return add_columns(docs, make, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string").drop("text")
