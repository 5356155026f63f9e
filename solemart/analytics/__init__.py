"""Market analytics built on the marts: ageing, comparisons, price series and demand."""
