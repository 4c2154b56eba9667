"""DataFrame -> DataFrame operators: observations, alignment, correlation,
features, formulas, signals and report shaping."""
