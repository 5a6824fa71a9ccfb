-- The three odds columns, with null for NaN and the infinities.
if(isfinite(avgh), avgh, NULL) AS avgh,
if(isfinite(avgd), avgd, NULL) AS avgd,
if(isfinite(avga), avga, NULL) AS avga
