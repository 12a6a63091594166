"""DataFrame-to-DataFrame operators: current bars, statement joins, universes, splits."""
