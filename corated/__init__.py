"""Similarity search and collaborative filtering on Spark, implemented as DataFrame transformations."""

from corated.functions.hyperplanes import Hyperplanes
from corated.functions.minhash import MinHash
from corated.operators.beam import BeamSearch, beam_candidates, hyperplane_signatures
from corated.operators.components import similar_item_groups
from corated.operators.cosine import (
    cosine_scores,
    cosine_similarity_join,
    exact_cosine_join,
    exact_cosine_pairs,
    similar_items_cosine,
)
from corated.operators.encoding import decode_pair_ids, index_ids
from corated.operators.evaluation import (
    error_histogram,
    error_report,
    pair_precision_recall,
    prediction_errors,
    rmse,
)
from corated.operators.holdout import (
    exclude_holdout_keys,
    exclude_holdout_rows,
    training_ratings,
)
from corated.operators.jaccard import (
    exact_jaccard_pairs,
    jaccard_scores,
    lsh_bands,
    lsh_candidates,
    minhash_signatures,
    similar_items_jaccard,
)
from corated.operators.matrix import RatingMatrix
from corated.operators.nearest_items import top_similar_items
from corated.operators.pairs import (
    canonical_pairs,
    filter_similar,
    pair_set,
    sort_pairs,
)
from corated.operators.ratings import (
    as_ratings,
    current_ratings,
    item_user_sets,
    leave_one_out_means,
    mean_ratings,
    rating_profiles,
)
from corated.operators.recommend import (
    recommend_from_similar_items,
    recommend_from_similar_users,
)
from corated.operators.vector_search import vector_cosine_join
from corated.operators.vectors import dense_vectors, incidence_vectors, rating_vectors

__all__ = [
    "BeamSearch",
    "Hyperplanes",
    "MinHash",
    "RatingMatrix",
    "as_ratings",
    "beam_candidates",
    "canonical_pairs",
    "cosine_scores",
    "cosine_similarity_join",
    "current_ratings",
    "decode_pair_ids",
    "dense_vectors",
    "error_histogram",
    "error_report",
    "exact_cosine_join",
    "exact_cosine_pairs",
    "exact_jaccard_pairs",
    "exclude_holdout_keys",
    "exclude_holdout_rows",
    "filter_similar",
    "hyperplane_signatures",
    "incidence_vectors",
    "index_ids",
    "item_user_sets",
    "jaccard_scores",
    "leave_one_out_means",
    "lsh_bands",
    "lsh_candidates",
    "mean_ratings",
    "minhash_signatures",
    "pair_precision_recall",
    "pair_set",
    "prediction_errors",
    "rating_profiles",
    "rating_vectors",
    "recommend_from_similar_items",
    "recommend_from_similar_users",
    "rmse",
    "similar_item_groups",
    "similar_items_cosine",
    "similar_items_jaccard",
    "sort_pairs",
    "top_similar_items",
    "training_ratings",
    "vector_cosine_join",
]
