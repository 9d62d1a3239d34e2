-- with: _all_providers, _rollup, _models
