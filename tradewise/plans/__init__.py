"""Reports: each takes :class:`~tradewise.schema.TradeTables` and keyword parameters
and returns a lazy DataFrame. Defaults are the parameters a dashboard opens with."""
