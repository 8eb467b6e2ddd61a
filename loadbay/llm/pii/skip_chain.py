"""A skip-chain conditional random field (CRF; Sutton and McCallum, 2004), implemented in NumPy.

In addition to the linear chain between adjacent tokens, skip edges connect the mentions of each
rare capitalised or numeric token in a text, regardless of distance, case and accents. Evidence at
one mention, such as "Dr." before a name, therefore propagates to the others. Skip edges introduce
cycles, so both training and inference estimate marginals with loopy belief propagation.

Mentions form a star graph whose hub is the mention with the highest unary entity potential, which
keeps the edge count linear. Messages into the hub are averaged so that repetition alone does not
count as evidence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from loadbay.llm.pii.patterns import Span
from loadbay.llm.tokens import DIGIT, UPPER, find_sorted_indices, tokenise

# Two mentions are at most two skip edges apart, which leaves four hops along the chain.
MESSAGE_PASSING_ITERATIONS = 6
# Context offsets, relative to a token, for its word, casing and shape features.
WORD_OFFSETS = (-4, -3, -2, -1, 0, 1)
CASING_OFFSETS = (-2, -1, 0, 1)
SHAPE_OFFSETS = (0, 1)
# Token length bin edges for the shape feature.
LENGTH_BIN_EDGES = (2, 3, 4, 5, 7, 12, 20)
# Minimum document frequency; words below it all map to a single rare-word id.
MIN_TEXTS_PER_WORD = 25

# Reserved word ids: 0 for padding, 1 for a repeat of the previous token, 2 for rare words.
_ECHO, _RARE = 1, 2
_NUM_CASINGS = 32
_NUM_SHAPES = _NUM_CASINGS * (len(LENGTH_BIN_EDGES) + 1) * 2
_PADDING_NODES = max(map(abs, WORD_OFFSETS))
_LOG_ZERO = -1e4


class TokenGraph:
    """The nodes, features and edges of a batch of texts.

    Texts are separated by padding nodes clamped to the outside label. These block message passing,
    so a text's labels are independent of the other texts in its batch.
    """

    def __init__(self, texts: Sequence[str], vocabulary: np.ndarray):
        self.tokens = tokens = tokenise(texts)
        self.nodes = np.arange(len(tokens.word)) + _PADDING_NODES * (tokens.text_no + 1)
        self.size = len(self.nodes) + _PADDING_NODES * (len(texts) + 1)
        self.gaps = np.flatnonzero(self._spread(1) == 0)

        lengths = tokens.end - tokens.start
        casing_ids = 2 * tokens.all_classes.astype(np.intp) + (
            tokens.first_class == UPPER
        )
        has_previous = np.diff(self.nodes, prepend=0) == 1
        no_space_before = has_previous & (tokens.start == np.roll(tokens.end, 1))
        shape_ids = casing_ids + _NUM_CASINGS * (
            2 * np.searchsorted(LENGTH_BIN_EDGES, lengths, "right") + no_space_before
        )
        word_ids = _RARE + 1 + find_sorted_indices(vocabulary, tokens.word)
        word_ids[has_previous & (tokens.word == np.roll(tokens.word, 1))] = _ECHO
        node_words, node_casings, node_shapes = map(
            self._spread, (word_ids, casing_ids, shape_ids)
        )
        self.features = [
            *(np.roll(node_words, -offset) for offset in WORD_OFFSETS),
            *(np.roll(node_casings, -offset) for offset in CASING_OFFSETS),
            *(np.roll(node_shapes, -offset) for offset in SHAPE_OFFSETS),
            _NUM_CASINGS * np.roll(node_casings, 1) + node_casings,
        ]

        is_entity_like = (tokens.first_class == UPPER) | (
            (tokens.all_classes & DIGIT) != 0
        )
        mention_indices = np.flatnonzero(
            is_entity_like & (lengths > 2) & (word_ids == _RARE)
        )
        self._mentions = self.nodes[mention_indices]
        self._mentioned = tokens.word[mention_indices] + tokens.text_no[
            mention_indices
        ].astype(np.uint64)

    def skip_edges(self, potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hub and spoke nodes of each skip edge, given the unary log potentials."""
        order = np.argsort(-potentials[1:, self._mentions].max(axis=0), kind="stable")
        _, first_indices, inverse = np.unique(
            self._mentioned[order], return_index=True, return_inverse=True
        )
        mentions = self._mentions[order]
        hubs = mentions[first_indices[inverse]]
        return hubs[hubs != mentions], mentions[hubs != mentions]

    def _spread(self, values: np.ndarray | int) -> np.ndarray:
        """Scatter per-token values into a per-node array, with 0 at padding nodes."""
        node_values = np.zeros(self.size, np.intp)
        node_values[self.nodes] = values
        return node_values


@dataclass(frozen=True)
class SkipChainTagger:
    """Skip-chain CRF model. Label 0 is the outside label, and the others map to ``kinds``.

    ``weights`` holds unary log potentials indexed by feature, value and label. ``edges`` holds
    pairwise log potentials per label pair: first for chain edges, then for skip edges.
    """

    kinds: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray
    edges: np.ndarray

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's spans, merging consecutive tokens with the same predicted kind."""
        graph = TokenGraph(texts, self.vocabulary)
        labels = self.propagate(graph)[0].argmax(axis=0)
        boundaries = np.flatnonzero(np.diff(labels)) + 1
        tokens, spans = graph.tokens, [[] for _ in texts]
        for start_node, end_node in zip(boundaries, boundaries[1:]):
            if labels[start_node]:
                first_token, last_token = np.searchsorted(
                    graph.nodes, [start_node, end_node - 1]
                )
                offsets = int(tokens.start[first_token]), int(tokens.end[last_token])
                spans[tokens.text_no[first_token]].append(
                    Span(self.kinds[labels[start_node] - 1], *offsets)
                )
        return spans

    def propagate(self, graph: TokenGraph) -> tuple[np.ndarray, list]:
        """Run loopy belief propagation and return the log beliefs and edge endpoints.

        Beliefs are indexed by label and node. Chain and skip edges each have two endpoints, given
        as nodes and their unnormalised cavity beliefs, which exclude the edge's own message.
        """
        unary = sum(
            table.take(values, axis=0)
            for table, values in zip(self.weights, graph.features)
        )
        unary = np.ascontiguousarray(unary.T)
        unary[1:, graph.gaps] = _LOG_ZERO
        hubs, spokes = graph.skip_edges(unary)
        degrees = np.bincount(hubs)[hubs].astype(unary.dtype)
        chain_potential, skip_potential = np.exp(self.edges)
        beliefs = unary
        forward_msgs = 0
        backward_msgs = 0
        msgs_to_spoke = 0
        msgs_to_hub = 0
        for _ in range(MESSAGE_PASSING_ITERATIONS):
            left_cavity = _exp_log_beliefs(beliefs[:, :-1] - backward_msgs)
            right_cavity = _exp_log_beliefs(beliefs[:, 1:] - forward_msgs)
            hub_cavity = _exp_log_beliefs(beliefs[:, hubs] - msgs_to_hub)
            spoke_cavity = _exp_log_beliefs(beliefs[:, spokes] - msgs_to_spoke)
            forward_msgs = np.log(chain_potential.T @ left_cavity)
            backward_msgs = np.log(chain_potential @ right_cavity)
            msgs_to_spoke = np.log(skip_potential.T @ hub_cavity)
            msgs_to_hub = np.log(skip_potential @ spoke_cavity) / degrees
            beliefs = unary.copy()
            beliefs[:, 1:] += forward_msgs
            beliefs[:, :-1] += backward_msgs
            beliefs[:, spokes] += msgs_to_spoke
            for belief, messages in zip(beliefs, msgs_to_hub):
                np.add.at(belief, hubs, messages)
        chain_endpoints = (slice(None, -1), left_cavity), (slice(1, None), right_cavity)
        return beliefs, [chain_endpoints, ((hubs, hub_cavity), (spokes, spoke_cavity))]

    def gradients(
        self, graph: TokenGraph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihood gradients (observed - expected) for ``weights`` and ``edges``."""
        observed = np.eye(len(self.kinds) + 1, dtype=np.float32)[:, labels]
        beliefs, edge_endpoints = self.propagate(graph)
        unnormalised_probs = _exp_log_beliefs(beliefs)
        residuals = observed - unnormalised_probs / unnormalised_probs.sum(axis=0)
        # The outside label is the reference class, so its weights stay at zero.
        residuals[0] = 0
        num_values = self.weights.shape[1]
        weight_grads = [
            [np.bincount(values, r, num_values) for r in residuals]
            for values in graph.features
        ]
        edge_grads = [
            observed[:, src_nodes] @ observed[:, dst_nodes].T
            - potential
            * (
                (src_cavity / (src_cavity * (potential @ dst_cavity)).sum(axis=0))
                @ dst_cavity.T
            )
            for potential, ((src_nodes, src_cavity), (dst_nodes, dst_cavity)) in zip(
                np.exp(self.edges), edge_endpoints
            )
        ]
        return np.transpose(weight_grads, (0, 2, 1)), np.array(edge_grads)


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    epochs: int = 8,
    batch_size: int = 60,
    learning_rate: float = 2.0,
    l1: float = 0.01,
) -> SkipChainTagger:
    """Train a tagger with AdaGrad on ``(text, spans)`` examples with arbitrary span kinds.

    The ``l1`` penalty zeroes the weights of the many words that occur near a span only by chance.
    """
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    if not kinds:
        raise ValueError("the examples hold no span to learn from")
    vocabulary = _build_vocabulary([text for text, _ in examples])
    batches = []
    for offset in range(0, len(examples), batch_size):
        texts, spans = zip(*examples[offset : offset + batch_size])
        graph = TokenGraph(texts, vocabulary)
        batches.append((graph, _spans_to_labels(graph, spans, kinds)))

    num_features = len(TokenGraph([""], vocabulary).features)
    num_labels = len(kinds) + 1
    num_values = max(len(vocabulary) + _RARE + 1, _NUM_SHAPES, _NUM_CASINGS**2)
    weights = np.zeros((num_features, num_values, num_labels), "f4")
    tagger = SkipChainTagger(
        kinds, vocabulary, weights, np.zeros((2, num_labels, num_labels), "f4")
    )
    params = (tagger.weights, tagger.edges)
    squared_grad_sums = [np.ones_like(param) for param in params]
    steps = batches * epochs
    for batch, rate in zip(
        steps, np.linspace(learning_rate, 0, len(steps), endpoint=False)
    ):
        for param, squared_grad_sum, gradient in zip(
            params, squared_grad_sums, tagger.gradients(*batch)
        ):
            squared_grad_sum += gradient**2
            step_sizes = float(rate) / np.sqrt(squared_grad_sum)
            param += step_sizes * gradient
            param -= np.clip(param, -l1 * step_sizes, l1 * step_sizes)
    return tagger


def _build_vocabulary(texts: Sequence[str]) -> np.ndarray:
    tokens = tokenise(texts)
    _, first_occurrences = np.unique(
        tokens.word + tokens.text_no.astype(np.uint64), return_index=True
    )
    words, doc_frequencies = np.unique(
        tokens.word[first_occurrences], return_counts=True
    )
    return words[doc_frequencies >= MIN_TEXTS_PER_WORD]


def _spans_to_labels(
    graph: TokenGraph, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
) -> np.ndarray:
    tokens = graph.tokens
    labels = np.zeros(graph.size, np.intp)
    for text_index, text_spans in enumerate(spans):
        for kind, start, end in text_spans:
            overlaps = (
                (tokens.text_no == text_index)
                & (tokens.start < end)
                & (tokens.end > start)
            )
            labels[graph.nodes[overlaps]] = kinds.index(kind) + 1
    return labels


def _exp_log_beliefs(log_beliefs: np.ndarray) -> np.ndarray:
    return np.exp(log_beliefs - log_beliefs.max(axis=0))
