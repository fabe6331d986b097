"""First-fit allocation of a budget to queued requests, skipping any request that exceeds the remaining balance.

Each allocation depends on all earlier ones. To avoid processing a whole queue in one task, queues are split into
fixed-size pages. A page can be processed independently once its opening balance is known. For multi-page queues,
the opening balances are computed together in at most 64 passes, regardless of queue length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    element_at,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from gridledger.functions.amounts import integer_divide
from gridledger.operators.frames import union_all
from gridledger.operators.lookup import lookup_join, null_safe_semi_join
from gridledger.operators.running import running_total
from gridledger.runtime.scratch import materialize

PAGE_SIZE = 1024


def allocate_first_fit(
    requests: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Allocate each queue's budget in order, adding ``turn_no``, ``fits`` and ``remaining`` to each request.

    ``keys`` identifies the queue. ``requests`` must have a non-negative bigint ``amount`` and the queue's bigint
    ``budget``. ``order`` must be unique within a queue.
    """
    request_columns = [
        name for name in requests.columns if name not in (*keys, "budget")
    ]
    numbered = running_total(requests, keys, order, lit(1)).withColumnRenamed(
        "running_total", "turn_no"
    )
    pages = materialize(
        numbered.groupBy(
            *keys, "budget", integer_divide(col("turn_no") - 1, page_size).alias("page")
        ).agg(
            sort_array(collect_list(struct("turn_no", *request_columns))).alias(
                "requests"
            )
        )
    )

    def with_allocation(request: Column, index: Column) -> Column:
        before = col("balances")[index]
        after = col("balances")[index + 1]
        return request.withField("fits", request["amount"] <= before).withField(
            "remaining", after
        )

    balances = aggregate(
        "requests.amount",
        array("opening"),
        lambda acc, amount: array_append(
            acc, _balance_after_request(element_at(acc, -1), amount)
        ),
    )
    pages = _with_opening_balances(pages, keys).withColumn("balances", balances)
    return pages.select(*keys, "budget", inline(transform("requests", with_allocation)))


def _balance_after_request(balance: Column, amount: Column) -> Column:
    return when(amount <= balance, balance - amount).otherwise(balance)


def _with_opening_balances(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    multi_page_queues = pages.filter(col("page") == 1).select(*keys)
    if multi_page_queues.isEmpty():
        return pages.withColumn("opening", col("budget"))
    unresolved = null_safe_semi_join(pages, multi_page_queues).select(
        *keys,
        "page",
        col("requests.amount").alias("amounts"),
        col("budget").alias("balance"),
    )
    openings = []
    while not unresolved.isEmpty():
        resolved, unresolved = _resolve_opening_balances(unresolved, keys)
        openings.append(resolved)
    return lookup_join(pages, union_all(openings), [*keys, "page"]).withColumn(
        "opening", coalesce("opening", "budget")
    )


def _resolve_opening_balances(
    pages: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Run one pass and return the resolved opening balances and the pages that are still unresolved.

    ``balance`` is the queue's remaining budget before the first of these pages. The pass assumes that a request
    fits if and only if it is at most half of that balance, so opening balances follow from a running total. These
    estimates are exact up to and including the first page with a mismatched closing balance. In that page, either
    a large request fit or a small one did not. Both cases leave at most half of the balance for the next pass.
    """
    balance = col("balance")
    spent = col("spent")
    page = col("page")
    mismatch = col("surprise")
    small_amounts = F.filter(
        "amounts", lambda amount: amount <= integer_divide(balance, 2)
    )
    small_total = aggregate(
        small_amounts, lit(0).cast("decimal(38, 0)"), lambda acc, amount: acc + amount
    )
    totals = running_total(
        pages.withColumn("spent", small_total), keys, ["page"], spent
    )

    # Estimates after the first mismatch are discarded; the lower bound only prevents bigint overflow.
    estimate = greatest(
        balance - (col("running_total") - spent), least(balance, lit(-1))
    ).cast("bigint")
    closing = aggregate("amounts", estimate, _balance_after_request)
    page_balances = materialize(
        totals.select(
            *keys, page, spent, estimate.alias("opening"), closing.alias("closing")
        )
    )
    first_mismatches = (
        page_balances.filter(col("closing") != col("opening") - spent)
        .groupBy(*keys)
        .agg(F.min(struct("page", "closing")).alias("surprise"))
    )

    resolved = lookup_join(page_balances, first_mismatches, keys).filter(
        mismatch.isNull() | (page <= mismatch["page"])
    )
    unresolved = lookup_join(pages, first_mismatches, keys, "inner").filter(
        page > mismatch["page"]
    )
    eligible = F.filter("amounts", lambda amount: amount <= mismatch["closing"])
    return (
        resolved.select(*keys, page, "opening"),
        materialize(
            unresolved.select(
                *keys,
                page,
                eligible.alias("amounts"),
                mismatch["closing"].alias("balance"),
            )
        ),
    )
