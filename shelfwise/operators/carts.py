"""Carts and wishlists reduced from their action log with running windows.

Cart line rules, per (cart, product) in ``seq`` order: ``add`` creates or
replaces the line with its quantity and captured price; ``remove`` deletes
it; ``inc`` adds 1 to an existing line; ``dec`` subtracts 1 only from a line
above 1; ``inc`` and ``dec`` ignore absent lines; other actions do nothing.

No per-cart Python: an ``add`` or ``remove`` starts a segment, and inside an
``add`` segment the quantity is a walk reflected at 1.  With ``S`` the added
quantity plus the running sum of steps, the quantity is
``S + max(0, 1 - min(S))`` (running min), which windows compute directly.
An added quantity below 1 ignores ``dec`` until enough ``inc`` lift it to 1;
from there the reflected walk applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RUNNING = (Window.unboundedPreceding, Window.currentRow)


def cart_actions(actions: DataFrame) -> DataFrame:
    """Cart rows of the action log naming a product; retried copies count once."""
    return actions.where((F.col("list") == "cart") & F.col("id").isNotNull()).distinct()


def line_states(actions: DataFrame) -> DataFrame:
    """The state of the (cart, product) line after every cart action.

    Adds ``alive`` (the line exists), ``quantity`` and ``price``.  ``actions``
    holds deduplicated cart rows with a product id.
    """
    line = Window.partitionBy("cart_id", "id").orderBy("seq").rowsBetween(*_RUNNING)
    act = F.col("action")
    a = actions.withColumn("seg", F.sum(F.when(act.isin("add", "remove"), 1).otherwise(0)).over(line))
    seg = Window.partitionBy("cart_id", "id", "seg").orderBy("seq").rowsBetween(*_RUNNING)
    is_inc = (act == "inc").cast("int")
    a = (a.withColumn("head", F.first("action").over(seg))
         .withColumn("q0", F.first("quantity").over(seg))
         .withColumn("p0", F.first("discountedPrice").over(seg))
         .withColumn("incs", F.sum(is_inc).over(seg)))
    need = F.lit(1) - F.col("q0")
    step = (F.when(act == "inc", 1)
            .when((act == "dec") & ((F.col("incs") - is_inc) >= need), -1)
            .otherwise(0))
    active = F.col("incs") >= need
    a = (a.withColumn("s", F.col("q0") + F.sum(step).over(seg))
         .withColumn("active", active))
    a = a.withColumn("min_s", F.min(F.when(F.col("active"), F.col("s"))).over(seg))
    quantity = F.when(F.col("active"), F.col("s") + F.greatest(F.lit(0), F.lit(1) - F.col("min_s"))) \
                .otherwise(F.col("q0") + F.col("incs"))
    alive = F.coalesce(F.col("head") == "add", F.lit(False))
    return a.select("cart_id", "id", "seq", alive.alias("alive"),
                    F.when(alive, quantity).cast("bigint").alias("quantity"),
                    F.when(alive, F.col("p0")).alias("price"))


def cart_lines(actions: DataFrame) -> DataFrame:
    """Current lines per cart: quantity and the price captured by the last add."""
    states = line_states(cart_actions(actions))
    last = (states.groupBy("cart_id", "id")
            .agg(F.max_by(F.struct("alive", "quantity", "price"), "seq").alias("st")))
    return (last.where(F.col("st.alive"))
            .select("cart_id", "id", F.col("st.quantity").alias("quantity"),
                    F.col("st.price").alias("discountedPrice")))


def cart_totals(lines: DataFrame) -> DataFrame:
    """Per cart: total of price times quantity over its lines, and the number of lines."""
    return lines.groupBy("cart_id").agg(
        F.sum(F.col("discountedPrice") * F.col("quantity")).alias("total"),
        F.count("*").alias("lines"))


def checkouts(actions: DataFrame) -> DataFrame:
    """Checkout rows, numbered 1, 2, ... within their cart (a block-split running count)."""
    from shelfwise.operators.inventory import running_total

    c = actions.where((F.col("list") == "cart") & (F.col("action") == "checkout")).select(
        "cart_id", "seq").distinct().withColumn("one", F.lit(1))
    return running_total(c, "cart_id", ["seq"], "one", "k").drop("one")


def lines_at_checkouts(actions: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """The cart's lines as of every checkout: ``(cart_id, checkout_seq, id, quantity, price)``.

    Each line state holds from its action to the next action on the same
    line.  The checkouts of the cart inside that interval form a contiguous
    run of checkout numbers, so each state is exploded over exactly the
    checkouts that see it and then equi-joined to them: no pairing of
    checkouts with states outside their interval.  Checkout numbers are
    block-split running counts, so a very active cart is not one task.
    """
    from shelfwise.operators.inventory import running_total

    states = line_states(cart_actions(actions)) if states is None else states
    ck = checkouts(actions)
    events = (states.select("cart_id", "seq", F.lit(0).alias("is_ck"))
              .unionByName(ck.select("cart_id", "seq", F.lit(1).alias("is_ck"))))
    before = running_total(events, "cart_id", ["seq"], "is_ck", "ck_before").where(F.col("is_ck") == 0)
    total_ck = ck.groupBy("cart_id").agg(F.max("k").alias("n_ck"))
    line = Window.partitionBy("cart_id", "id").orderBy("seq")
    s = (states.join(before.select("cart_id", "seq", "ck_before"), ["cart_id", "seq"])
         .join(total_ck, "cart_id", "left")
         .withColumn("lo", F.col("ck_before") + 1)
         .withColumn("hi", F.coalesce(F.lead("ck_before").over(line), F.col("n_ck"), F.lit(0))))
    seen = s.where(F.col("alive") & (F.col("lo") <= F.col("hi"))).withColumn(
        "k", F.explode(F.sequence(F.col("lo"), F.col("hi"))))
    return (seen.join(ck.withColumnRenamed("seq", "checkout_seq"), ["cart_id", "k"])
            .select("cart_id", "checkout_seq", "id", "quantity", "price"))


def checkout_totals(actions: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Per checkout: lines of the cart at that moment, its total and whether events are emitted.

    ``states`` may carry precomputed :func:`line_states` (for instance a
    written table), since the checkout snapshot reads them in several branches.
    """
    lines = lines_at_checkouts(actions, states)
    totals = lines.groupBy("checkout_seq").agg(F.count("*").alias("lines"),
                                               F.sum(F.col("price") * F.col("quantity")).alias("total"))
    ck = checkouts(actions).select("cart_id", F.col("seq").alias("checkout_seq"))
    out = ck.join(totals, "checkout_seq", "left")
    return out.select("cart_id", "checkout_seq", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                      "total", F.coalesce(F.col("total") > 0, F.lit(False)).alias("emitted"))


def checkout_events(actions: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """One purchase per cart line at each checkout whose cart total is above 0.

    The total is a window over the checkout's own lines (bounded by one cart's
    size), so the lines are computed once.  ``states`` as in :func:`checkout_totals`.
    """
    lines = lines_at_checkouts(actions, states)
    total = F.sum(F.col("price") * F.col("quantity")).over(Window.partitionBy("checkout_seq"))
    return (lines.withColumn("total", total).where(F.col("total") > 0)
            .select("cart_id", "checkout_seq", "id", F.col("quantity").alias("count"), "price"))


def wishlist_items(actions: DataFrame) -> DataFrame:
    """Wished items per owner (last add or remove wins) with their number of moves to the cart."""
    w = actions.where((F.col("list") == "wish") & F.col("id").isNotNull()).distinct()
    decides = F.col("action").isin("add", "remove")
    per = w.groupBy("cart_id", "id").agg(
        F.max_by(F.when(decides, F.col("action")), F.when(decides, F.col("seq"))).alias("last"),
        F.count_if(F.col("action") == "to_cart").alias("moved"))
    return per.where(F.col("last") == "add").select("cart_id", "id", "moved")


def wishlist_to_cart_adds(actions: DataFrame) -> DataFrame:
    """A cart add of quantity 1 for every move of a wished item to the cart."""
    moves = actions.where((F.col("list") == "wish") & (F.col("action") == "to_cart")
                          & F.col("id").isNotNull()).select("cart_id", "seq", "id").distinct()
    return moves.withColumn("quantity", F.lit(1).cast("bigint"))
