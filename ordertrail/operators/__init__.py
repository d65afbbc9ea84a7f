"""DataFrame -> DataFrame steps. None of them triggers a Spark action unless
its docstring says so (quality gates, model fitting, storage)."""
