"""Jobs that resolve hierarchies and impute missing values in the product catalogue."""

from loadbay.plans.products.catalogue import (
    products_ever_ordered,
    resolve_product_successors,
)
from loadbay.plans.products.categories import (
    category_subtree_totals,
    flatten_category_tree,
)
from loadbay.plans.products.imputation import (
    impute_product_category,
    impute_product_weight,
)

JOBS = (
    products_ever_ordered,
    resolve_product_successors,
    flatten_category_tree,
    category_subtree_totals,
    impute_product_category,
    impute_product_weight,
)
