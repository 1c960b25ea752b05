"""URL verdicts from rules, extended by path templates learned per host.

Rules judge the pages they fit.  The others are judged by where they lie on
their host: paths are generalised into a tree of templates, branches whose
labelled pages behave alike are merged, and a template is rejected when most of
its labelled pages are unwanted.  Without labels, the pages that rules block are
the unwanted ones.  Segments that a rule names are never generalised with their
siblings: a rule on one section says nothing about the others.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swingtake.llm.runtime import settle, ship_package
from swingtake.operators.small import bounded_broadcast

UNSEEN_AT = 0.5             # chance of an unseen segment from which a node's segments are variable
SMOOTHING = 2.0             # pages that count as allowed in every template
REJECT_AT = 0.5             # smoothed share of unwanted pages
CONFIDENCE = 0.05           # of the bounds on both kinds of shares
SPREAD = math.sqrt(0.5 * math.log(2 / CONFIDENCE))      # Hoeffding bound on a share, times sqrt(pages)
VARIABLE = "*"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, where the path starts with ``path``."""
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def depth(self) -> int:
        """Number of path segments that the rule names."""
        return self.path.rstrip("/").count("/")


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty without ``://``."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.substr(F.col(url), at + 3))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return df.withColumns({
        "host": F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")),
        "path": F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))})


def rule_of(rules: Sequence[Rule]) -> Column:
    """The text of the longest rule that fits ``host`` and ``path``, else null."""
    fits = [F.when(((F.col("host") == r.host) | F.endswith(F.col("host"), F.lit("." + r.host)))
                   & F.startswith(F.col("path"), F.lit(r.path)), F.lit(r.text))
            for r in sorted(rules, key=lambda r: -len(r.text))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _template() -> Column:
    """The segments of ``path``, with numbers and long hexadecimal names generalised."""
    shape = F.transform(F.split("path", "/"), lambda s: F.regexp_replace(F.regexp_replace(
        s, r"[0-9a-fA-F]*[0-9][0-9a-fA-F]{7,}", "{id}"), r"[0-9]+", "{n}"))
    return F.slice(shape, 2, F.greatest(F.size(shape), F.lit(1)))


def _generalise(paths: DataFrame) -> DataFrame:
    """Replace segments in ``template`` below nodes of the tree whose segments are variable.

    The share of a node's ``rows`` whose segment occurs once estimates the chance that the
    next page brings an unseen one (Good-Turing); it must exceed ``UNSEEN_AT`` beyond chance.
    The first ``named`` segments of a path, those that a rule names, stay.
    """
    levels = paths.agg(F.coalesce(F.max(F.size("template")), F.lit(0))).first()[0]
    for level in range(levels):
        child = F.get("template", F.lit(level))
        paths = paths.withColumn("parent", F.slice("template", 1, level))
        once = F.count_if(F.col("n") == 1) / F.sum("n")
        variable = (paths.where(child.isNotNull()).groupBy("host", "parent", child.alias("child")).agg(F.sum("rows").alias("n"))
                    .groupBy("host", "parent").agg((once - SPREAD / F.sqrt(F.sum("n")) > UNSEEN_AT).alias("variable"))
                    .where("variable"))
        general = F.concat("parent", F.array(F.lit(VARIABLE)), F.slice("template", level + 2, levels))
        paths = settle(paths.join(variable, ["host", "parent"], "left").withColumn("template", F.when(
            F.col("variable") & child.isNotNull() & (F.col("named") <= level), general).otherwise(F.col("template")))
            .drop("parent", "variable"), "url-templates")
    return paths


def _alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the shares of unwanted pages in (labelled, unwanted, ...) may be equal (Hoeffding).

    Shares that lie half or more apart never count as equal, however few the pages.
    """
    if not a[0] or not b[0]:
        return False
    return abs(a[1] / a[0] - b[1] / b[0]) < min(0.5, SPREAD * (1 / math.sqrt(a[0]) + 1 / math.sqrt(b[0])))


def reject_templates(rows: pd.DataFrame) -> pd.DataFrame:
    """Rejected templates of one host, from ``template``, ``pages``, ``labelled`` and ``blocked``.

    ``pages`` are those that the share of blocked ones refers to.
    From the root down, siblings merge when they lead to the same kinds of pages
    and their labelled pages do not differ beyond chance.
    """
    branches = [list(t) for t in rows["template"]]
    counts = rows[["labelled", "blocked", "pages"]].to_numpy(dtype=float)
    for level in range(max(map(len, branches), default=0)):
        nodes: dict[tuple, dict[str, list[int]]] = {}
        for i, t in enumerate(branches):
            if len(t) > level:
                nodes.setdefault(tuple(t[:level]), {}).setdefault(t[level], []).append(i)
        for children in nodes.values():
            merged: list[tuple[str, np.ndarray, frozenset]] = []
            for name, members in sorted(children.items()):
                total = counts[members].sum(axis=0)
                below = frozenset(tuple(branches[i][level + 1:]) for i in members)
                for k, (first, other, kinds) in enumerate(merged):
                    if kinds == below and _alike(total, other):
                        merged[k] = first, other + total, kinds
                        for i in members:
                            branches[i][level] = first
                        break
                else:
                    merged.append((name, total, below))
    pooled: dict[tuple, np.ndarray] = {}
    for t, c in zip(branches, counts):
        pooled[tuple(t)] = pooled.get(tuple(t), 0) + c
    bad = [pooled[tuple(t)][1] / (pooled[tuple(t)][2] + SMOOTHING) >= REJECT_AT for t in branches]
    return rows.loc[bad, ["host", "template"]]


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", unwanted: Column | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page.

    ``rule`` is the longest rule that fits, else null.  Without one the verdict
    is to block where the page's template is rejected, and to allow elsewhere.
    Templates learn from ``unwanted``, a boolean over the columns of ``pages`` that is null
    for pages without a label; when it is not given, pages that a rule blocks are unwanted
    and all others count as wanted.  A template without unwanted pages is never rejected.
    A null URL has an empty host and path.  Columns with the four names are replaced.
    """
    ship_package(pages.sparkSession)
    verdicts = F.create_map(*[F.lit(x) for r in rules for x in (r.text, r.verdict)]) if rules else None
    label = F.lit(None).cast("boolean") if unwanted is None else unwanted
    ruled = with_host_and_path(pages.withColumn("_unwanted", label).drop("rule", "verdict"), url).withColumn("rule", rule_of(rules))
    ruled = ruled.withColumn("_ruled", verdicts[F.col("rule")] if rules else F.lit(None).cast("string"))
    depths = F.create_map(*[F.lit(x) for r in rules for x in (r.text, r.depth)])[F.col("rule")] if rules else F.lit(0)
    if unwanted is None:
        ruled = ruled.withColumn("_unwanted", F.col("_ruled") == "block")
    judged = F.count(F.lit(1)) if unwanted is None else F.count("_unwanted")
    paths = settle(ruled.select("host", _template().alias("own"), "_unwanted", F.coalesce(depths, F.lit(0)).alias("named"))
                   .groupBy("host", "own")
                   .agg(F.count(F.lit(1)).alias("rows"), judged.alias("pages"), F.count("_unwanted").alias("labelled"),
                        F.count_if("_unwanted").alias("blocked"), F.max("named").alias("named")),
                   "url-paths")
    # Only hosts with unwanted pages can have rejected templates.
    suspect = paths.where("blocked > 0").select("host").distinct()
    placed = _generalise(paths.join(suspect, "host", "left_semi").withColumn("template", F.col("own")))
    totals = placed.groupBy("host", "template").agg(
        *[F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")])

    def reject(rows: pd.DataFrame) -> pd.DataFrame:
        return reject_templates(rows)

    rejected = totals.groupBy("host").applyInPandas(reject, "host string, template array<string>")
    places = bounded_broadcast(settle(placed.join(rejected, ["host", "template"])
                                      .select("host", F.col("own").alias("_own"), F.lit("block").alias("_learned")),
                                      "rejected-paths"))
    return (ruled.withColumn("_own", _template()).join(places, ["host", "_own"], "left")
            .withColumn("verdict", F.coalesce("_ruled", "_learned", F.lit("allow")))
            .select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
                    "host", "path", "rule", "verdict"))
