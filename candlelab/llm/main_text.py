"""Main text of web pages: boosted trees score every node of a page, and a consistent choice of subtrees is kept."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candlelab.llm.boosting import BoostedTrees
from candlelab.llm.page_trees import PageTree, decode, features
from candlelab.llm.sample_pages import MARK, PageMaker
from candlelab.llm.staging import map_slices


@dataclass
class MainTextModel:
    evidence: dict[str, float]
    trees: BoostedTrees

    def extract_all(self, pages: list[str | None]) -> list[str]:
        """Each page's main text, one line per block; empty if there is none. All pages' nodes are scored at once."""
        trees = [PageTree(html or "").nodes for html in pages]
        if not trees:
            return []
        scores = self.trees.score(np.concatenate([features(nodes, self.evidence) for nodes in trees]))
        ends = np.cumsum([len(nodes) for nodes in trees])
        return ["\n".join(decode(nodes, part)) for nodes, part in zip(trees, np.split(scores, ends[:-1]))]

    def extract(self, html: str | None) -> str:
        """The main text of one page."""
        return self.extract_all([html])[0]


def labels(nodes) -> np.ndarray:
    """Which nodes hold nothing but marked text."""
    marked, texts = (np.array([f(x) for x in nodes]) for f in (lambda x: x.text.startswith(MARK), lambda x: bool(x.text)))
    marked, texts = marked.astype(int), texts.astype(int)
    for i in range(len(nodes) - 1, 0, -1):
        marked[nodes[i].parent] += marked[i]
        texts[nodes[i].parent] += texts[i]
    return ((marked == texts) & (marked > 0)).astype(float)


def train_main_text(pages: int = 800, seed: int = 7) -> MainTextModel:
    """Fit the model on that many generated pages; the same arguments give the same model."""
    maker = PageMaker(seed)
    trees = [PageTree(maker.page()).nodes for _ in range(pages)]
    truth = [labels(nodes) for nodes in trees]
    kept, left = Counter(), Counter()
    for nodes, y in zip(trees, truth):
        for x, main in zip(nodes, y):
            (kept if main else left).update(set(x.words))
    evidence = {w: math.log((kept[w] + 1) / (left[w] + 1)) for w in kept | left if kept[w] + left[w] >= 5}
    for nodes in trees:
        for x in nodes:
            x.text = x.text.removeprefix(MARK)
    x = np.concatenate([features(nodes, evidence) for nodes in trees])
    return MainTextModel(evidence, BoostedTrees().fit(x, np.concatenate(truth)))


def extract_main_text(pages: DataFrame, model: MainTextModel) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id, url, html``).

    Null and empty pages have an empty text. Repeated rows are extracted each; extra columns are ignored.
    """
    shipped = pages.sparkSession.sparkContext.broadcast(model)

    def step():
        def extracted(batch: pa.RecordBatch) -> dict:
            texts = shipped.value.extract_all(batch.column("html").to_pylist())
            return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts, "n_chars": list(map(len, texts))}

        return extracted

    id_type = pages.schema["page_id"].dataType.simpleString()
    return map_slices(pages.select("page_id", "url", "html"), step, f"page_id {id_type}, url string, text string, n_chars long")


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"), train_main_text())
