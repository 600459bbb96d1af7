SELECT trans_num, slot, ("value" - center) / spread AS "value"
FROM @tree_preprocessor JOIN @fit_preprocessor USING (slot)
