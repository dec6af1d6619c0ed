"""A bidirectional LSTM-CRF and its gradients, implemented in numpy (Lample et al., NAACL 2016).

Equal-length windows are processed in batches, with time as the first array axis and the batch as
the last. Gates use hard sigmoids and the activation function is softsign, which together take a
fifth of the time of ``tanh``.

Tags follow the BIO scheme: 0 is outside, and with ``n`` entity types, tags 1 to ``n`` begin a span
and the next ``n`` continue it. Spans are at least two characters long and at least one apart.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

OUTSIDE_TAG = 0
GATE_SLOPE = 0.25
# Score for transitions that are invalid under the tagging scheme.
FORBIDDEN_TRANSITION_SCORE = -1e4
# Adam's decay rates and the maximum norm for gradient clipping.
MOMENTUM = 0.9
VARIANCE_DECAY = 0.98
MAX_GRADIENT = 5.0


@dataclass(frozen=True, eq=False)
class LstmCrf:
    """Model weights. Each direction's ``cells`` multiply ``[char embedding, 1, hidden state]``."""

    embedding: np.ndarray
    cells: np.ndarray
    emission: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls,
        vocab_size: int,
        n_types: int,
        embed_dim: int,
        n_hidden: int,
        rng: np.random.Generator,
    ) -> LstmCrf:
        """Initialise a random LSTM biased to retain state, with outputs that predict no spans."""
        n_tags = 2 * n_types + 1
        cells = rng.normal(0, 0.4, (2, 4 * n_hidden, embed_dim + 1 + n_hidden))
        cells[:, : 3 * n_hidden, embed_dim] = 0.8
        weights = (
            rng.normal(0, 1, (embed_dim, vocab_size)),
            cells,
            np.zeros((2, n_tags, n_hidden)),
            np.append(0, np.full(n_tags - 1, -1))[:, None],
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    @property
    def weights(self) -> list[np.ndarray]:
        """All weight arrays, in field order."""
        return [getattr(self, field.name) for field in fields(self)]

    @property
    def step_scores(self) -> np.ndarray:
        """The tag transition scores, with invalid transitions masked out."""
        b_tags, i_tags = np.arange(1, len(self.bias)).reshape(2, -1)
        allowed = np.zeros(self.transitions.shape, dtype=bool)
        allowed[OUTSIDE_TAG, OUTSIDE_TAG] = allowed[OUTSIDE_TAG, b_tags] = allowed[
            i_tags, OUTSIDE_TAG
        ] = True
        allowed[b_tags, i_tags] = allowed[i_tags, i_tags] = True
        return np.where(allowed, self.transitions, FORBIDDEN_TRANSITION_SCORE)

    def tag_scores(
        self, char_ids: np.ndarray, cache: list[tuple] | None = None
    ) -> np.ndarray:
        """Score each tag relative to the outside tag. ``cache`` saves activations for backprop."""
        embed_dim = len(self.embedding)
        n_hidden = self.emission.shape[2]
        cells = self.cells.copy()
        cells[:, :-n_hidden] *= GATE_SLOPE
        cells[:, :-n_hidden, embed_dim] += 0.5
        # Run both directions together, in buffers small enough to stay in the CPU cache.
        inputs = np.zeros((2, embed_dim + 1 + n_hidden, char_ids.shape[1]), cells.dtype)
        inputs[:, embed_dim] = 1
        hidden = inputs[:, -n_hidden:]
        cell_state = np.zeros_like(inputs[:, -n_hidden:])
        emission = np.concatenate([[self.bias / 2] * 2, self.emission], axis=2)
        emission = emission - emission[:, :1]
        scores = np.zeros(
            (len(char_ids), len(self.bias), char_ids.shape[1]), cells.dtype
        )
        for t, pair in enumerate(np.stack([char_ids, char_ids[::-1]], axis=1).copy()):
            inputs[:, :embed_dim] = self.embedding.take(
                pair, axis=1, mode="clip"
            ).swapaxes(0, 1)
            preact = (cells @ inputs).reshape(2, 4, n_hidden, -1)
            gates = preact[:, :3].clip(0, 1, out=preact[:, :3])
            candidate = _softsign(preact[:, 3])
            snapshot = () if cache is None else (inputs.copy(), cell_state.copy())
            cell_state *= gates[:, 0]
            cell_state += gates[:, 1] * candidate
            cell_act = _softsign(cell_state)
            np.multiply(gates[:, 2], cell_act, out=hidden)
            forward, backward = emission @ inputs[:, embed_dim:]
            scores[t] += forward
            scores[-1 - t] += backward
            if snapshot:
                cache.append((*snapshot, gates, candidate, cell_act))
        return scores

    def decode(self, char_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run Viterbi and return the windows with spans, their best paths and cumulative scores.

        Scores are log-odds relative to the path with no spans.
        """
        best, trans = self.tag_scores(char_ids), self.step_scores
        trans = trans - trans[OUTSIDE_TAG, OUTSIDE_TAG]
        b_tags = slice(1, len(trans) // 2 + 1)
        i_tags = slice(len(trans) // 2 + 1, None)
        o_to_b = trans[OUTSIDE_TAG, b_tags, None]
        i_to_o = trans[i_tags, OUTSIDE_TAG, None]
        b_to_i, i_to_i = (
            trans[tags, i_tags].diagonal()[:, None] for tags in (b_tags, i_tags)
        )
        for prev, curr in zip(best, best[1:]):
            np.maximum(
                prev[OUTSIDE_TAG],
                (prev[i_tags] + i_to_o).max(axis=0),
                out=curr[OUTSIDE_TAG],
            )
            curr[b_tags] += prev[OUTSIDE_TAG] + o_to_b
            curr[i_tags] += np.maximum(prev[b_tags] + b_to_i, prev[i_tags] + i_to_i)

        windows = np.flatnonzero(best[-1].max(axis=0) > 0)
        best = best[:, :, windows]
        paths = best.argmax(axis=1)
        for t in reversed(range(len(best) - 1 if len(windows) else 0)):
            paths[t] = (best[t] + trans[:, paths[t + 1]]).argmax(axis=0)
        return windows, paths, np.take_along_axis(best, paths[:, None], axis=1)[:, 0]

    def loss(
        self, char_ids: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the negative log-likelihood of the tags over all windows, and its gradients."""
        cache: list[tuple] = []
        loss, d_scores, d_trans = _crf_loss(
            self.tag_scores(char_ids, cache), self.step_scores, tags
        )
        inputs, prev_cell, gates, candidate, cell_act = map(np.stack, zip(*cache))
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(inputs.dtype)
        d_emission = (d_scores @ (gates[:, :, 2] * cell_act).mT).sum(axis=0)
        d_preact = self._through_time(
            self.emission.mT @ d_scores, prev_cell, gates, candidate, cell_act
        )
        d_cells = (d_preact @ inputs.mT).sum(axis=0)
        d_embedded = self.cells[:, :, : len(self.embedding)].mT @ d_preact
        one_hot = np.eye(self.embedding.shape[1], dtype=inputs.dtype)[char_ids]
        d_embedding = ((d_embedded[:, 0] + d_embedded[::-1, 1]) @ one_hot).sum(axis=0)
        d_bias = d_scores[:, 0].sum(axis=(0, 2))[:, None]
        return loss, [d_embedding, d_cells, d_emission, d_bias, d_trans]

    def fit(
        self, char_ids: np.ndarray, tags: np.ndarray, batches: np.ndarray, lr: float
    ) -> None:
        """Run one Adam step per batch of window indices, decaying the learning rate to zero."""
        means, variances = (
            [np.zeros_like(param) for param in self.weights] for _ in range(2)
        )
        for step, batch in enumerate(batches, 1):
            _, gradients = self.loss(char_ids[:, batch], tags[:, batch])
            grad_norm = np.sqrt(
                sum(np.square(gradient).sum() for gradient in gradients)
            )
            scale = 1 / max(len(batch), grad_norm / MAX_GRADIENT)
            step_size = lr * min(1, 2 * (1 - step / len(batches)))
            step_size *= np.sqrt(1 - VARIANCE_DECAY**step) / (1 - MOMENTUM**step)
            for param, gradient, mean, variance in zip(
                self.weights, gradients, means, variances
            ):
                mean += (1 - MOMENTUM) * (scale * gradient - mean)
                variance += (1 - VARIANCE_DECAY) * (
                    np.square(scale * gradient) - variance
                )
                param -= step_size * mean / (np.sqrt(variance) + 1e-8)

    def _through_time(
        self, d_outputs: np.ndarray, *activations: np.ndarray
    ) -> np.ndarray:
        """Backpropagate through time and return the pre-activation gradients for each time step."""
        prev_cell, gates, candidate, cell_act = activations
        gated = np.stack([prev_cell, candidate, cell_act], axis=2) * (
            (gates > 0) & (gates < 1)
        )
        candidate_deriv = gates[:, :, 1] * np.square(1 - np.abs(candidate))
        cell_deriv = gates[:, :, 2] * np.square(1 - np.abs(cell_act))
        d_preact = np.concatenate(
            [GATE_SLOPE * gated, candidate_deriv[:, :, None]], axis=2
        )
        d_preact_flat = d_preact.reshape(len(gates), 2, -1, d_preact.shape[-1])
        recurrent = self.cells[:, :, -candidate.shape[2] :].mT.copy()
        d_next = 0
        d_cell_state = 0
        for t in reversed(range(len(gates))):
            d_hidden = d_outputs[t] + d_next
            d_cell_state = d_cell_state + d_hidden * cell_deriv[t]
            d_preact[t, :, :2] *= d_cell_state[:, None]
            d_preact[t, :, 2] *= d_hidden
            d_preact[t, :, 3] *= d_cell_state
            d_next = recurrent @ d_preact_flat[t]
            d_cell_state = d_cell_state * gates[t, :, 0]
        return d_preact_flat


def _softsign(values: np.ndarray) -> np.ndarray:
    divisor = np.abs(values)
    divisor += 1
    return np.divide(values, divisor, out=divisor)


def _crf_loss(
    scores: np.ndarray, trans: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss and its gradients (expected minus true counts) by scaled forward-backward."""
    scores = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    potentials = np.exp(scores)
    trans_potentials = np.exp(trans.astype(np.float64))
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    norms = np.empty(tags.shape)
    for t in range(len(potentials)):
        if t:
            forward[t] *= trans_potentials.T @ forward[t - 1]
        forward[t] /= forward[t].sum(axis=0, out=norms[t])
    potentials /= norms[:, None]
    for t in reversed(range(1, len(potentials))):
        potentials[t] *= backward[t]
        backward[t - 1] = trans_potentials @ potentials[t]

    one_hot = (tags[:, None] == np.arange(len(trans))[:, None]).astype(np.float64)
    true_trans = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    loss = np.log(norms).sum() - (one_hot * scores).sum() - (true_trans * trans).sum()
    expected_trans = trans_potentials * (forward[:-1] @ potentials[1:].mT).sum(axis=0)
    return float(loss), forward * backward - one_hot, expected_trans - true_trans
