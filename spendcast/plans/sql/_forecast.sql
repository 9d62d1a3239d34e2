-- with: _spend, _models
