"""Compute numeric features for each DOM node, independent of language and of other pages."""

import numpy as np
import pandas as pd

from tallyhouse.llm.extraction.markup import HINTS
from tallyhouse.llm.extraction.tree import KINDS, Forest

_SENTENCE_ENDS = tuple('.!?…。"”')


def compute_node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix of shape (n_features, n_nodes)."""
    nodes = _NodeAggregator(forest)
    lead = nodes.lead_container()
    headline = nodes.headline()
    is_boilerplate = nodes.is_furniture & ~nodes.contains(lead)
    # A node's branch root is its highest ancestor that does not contain the lead container.
    is_branch_root = ~nodes.contains(lead) & nodes.contains(lead)[forest.parents]
    branch_roots = np.maximum(nodes.above(is_branch_root * nodes.index), nodes.roots)
    return np.array(
        [
            *nodes.is_kind.values(),
            *nodes.has_hint.values(),
            is_boilerplate,
            nodes.above(is_boilerplate),
            *(
                nodes.above(is_boilerplate & hint_mask) > 0
                for hint_mask in nodes.has_hint.values()
            ),
            nodes.below(nodes.run_prose * (nodes.above(is_boilerplate) == 0))
            / nodes.chars,
            *nodes.landmarks(),
            nodes.depths,
            *nodes.densities(),
            *nodes.siblings(),
            *nodes.outline(nodes.index),
            *nodes.outline(forest.parents),
            *nodes.outline(branch_roots),
            *nodes.relation_to(lead),
            *nodes.relation_to(headline),
        ],
        np.float32,
    )


class _NodeAggregator:
    """Aggregate values over subtrees and ancestors using prefix sums in document order."""

    def __init__(self, forest: Forest):
        self.forest = forest
        self.index = np.arange(len(forest.texts))
        self.pages = np.searchsorted(forest.roots, self.index, "right") - 1
        self.roots = forest.roots[self.pages]
        self.depths = self.above(np.ones_like(self.index))
        self.is_kind = {
            kind: forest.kinds == kind_id for kind_id, kind in enumerate(KINDS)
        }
        self.has_hint = {
            hint: forest.hints >> bit & 1 == 1 for bit, hint in enumerate(HINTS)
        }
        self.is_furniture = np.any(
            [v for k, v in self.has_hint.items() if k != "content"], axis=0
        )

        run_chars = np.array([len(text) for text in forest.texts])
        self.run_prose = run_chars - forest.link_chars
        self.chars = self.below(run_chars).clip(min=1)
        self.prose = self.below(self.run_prose)
        self.runs = self.below(self.is_kind["run"])
        self.sizes = forest.ends - self.index
        group_ids, _ = pd.factorize(
            (forest.parents * len(KINDS) + forest.kinds) << 32 | self.sizes
        )
        self.twins = np.bincount(group_ids)[group_ids]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.forest.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        sums_by_end = np.bincount(self.forest.ends, values)[:-1].astype(np.int64)
        return np.cumsum(values - sums_by_end)

    def contains(self, node_indices: np.ndarray) -> np.ndarray:
        return (self.index <= node_indices) & (node_indices < self.forest.ends)

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the highest-scoring node in its page, taking the first on ties."""
        is_best = scores == np.maximum.reduceat(scores, self.forest.roots)[self.pages]
        candidates = np.where(is_best, self.index, len(self.index))
        return np.minimum.reduceat(candidates, self.forest.roots)[self.pages]

    def lead_container(self) -> np.ndarray:
        """Find the element whose own paragraphs have the most non-link text, weighted by markup."""
        parents = self.forest.parents
        has_only_runs = self.sizes == self.runs + 1
        is_paragraph = has_only_runs & (self.is_kind["paragraph"] | (self.runs == 1))
        containers = np.where(is_paragraph[parents], parents[parents], parents)
        text_scores = np.bincount(
            containers, self.run_prose * self.promise(), len(parents)
        )
        has_headline = np.bincount(parents, self.is_kind["headline"], len(parents)) > 0
        return self.best_of_page(text_scores * (1 + 3 * has_headline))

    def headline(self) -> np.ndarray:
        """Find the page's highest-scoring ``h1``, falling back to the root."""
        return self.best_of_page(
            self.is_kind["headline"] * (1 + self.prose) * self.promise()
        )

    def promise(self) -> np.ndarray:
        """Score how strongly the tags and hints of a node and its ancestors suggest an article."""
        in_content = self.above(self.has_hint["content"]) > 0
        in_article = self.above(self.is_kind["article"]) > 0
        boilerplate_penalty = 0.01 ** self.above(self.is_furniture).clip(max=9)
        return boilerplate_penalty * (1 + 2 * in_content + 9 * in_article)

    def landmarks(self) -> list[np.ndarray]:
        """Count each type of content landmark in a node's ancestors, subtree and page."""
        masks = [self.is_kind[kind] for kind in ("article", "main", "headline")]
        masks.append(self.has_hint["content"])
        subtree_counts = [self.below(mask) for mask in masks]
        return [
            *map(self.above, masks),
            *subtree_counts,
            *(c[self.roots] for c in subtree_counts),
        ]

    def densities(self) -> list[np.ndarray]:
        ends_sentence = np.array(
            [text.endswith(_SENTENCE_ENDS) for text in self.forest.texts]
        )
        return [
            self.chars,
            self.runs,
            self.chars / self.sizes,
            self.below(ends_sentence) / self.runs.clip(min=1),
            self.below(self.is_kind["paragraph"]) / self.runs.clip(min=1),
        ]

    def siblings(self) -> list[np.ndarray]:
        parents = self.forest.parents
        ends = self.forest.ends
        return [
            np.bincount(parents)[parents],
            self.index == parents + 1,
            ends == ends[parents],
            (self.index - parents) / self.sizes[parents],
            self.chars / self.chars[parents],
            self.above((self.twins > 1) & (self.runs > 1)),
        ]

    def outline(self, node_indices: np.ndarray) -> list[np.ndarray]:
        """Return summary features of the nodes at `node_indices`, such as each node's parent."""
        has_copyright = np.array(["©" in text for text in self.forest.texts])
        features = [
            self.forest.kinds,
            self.twins,
            self.prose / self.chars,
            self.prose / self.prose[self.roots].clip(min=1),
            self.chars / self.runs.clip(min=1),
            self.below(self.forest.controls),
            self.below(has_copyright),
        ]
        return [values[node_indices] for values in features]

    def relation_to(self, anchors: np.ndarray) -> list[np.ndarray]:
        """Return each node's distance, in tree levels and text runs, to its page's anchor node."""
        common_depth = self.above(self.contains(anchors))
        runs_before = np.append(0, np.cumsum(self.is_kind["run"]))
        ends = self.forest.ends
        return [
            self.depths[anchors] - common_depth,
            self.depths - common_depth,
            (1 + runs_before[anchors] - runs_before[ends]).clip(min=0),
            (1 + runs_before[:-1] - runs_before[ends[anchors]]).clip(min=0),
        ]
