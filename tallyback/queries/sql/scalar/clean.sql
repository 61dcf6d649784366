CASE WHEN @unless_null_word($value) IS NOT NULL THEN @trim($value) END
