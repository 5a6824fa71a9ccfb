-- Each of "inputs" scored by the saved model in its model_name, on the features in its map x.
WITH linear AS (
    SELECT inputs.* EXCLUDE (x),
           list_transform([1, 2, 3], lambda k: intercepts[k] + list_sum(list_transform(
               features, lambda f: f.weights[k] * (
                   (if(isfinite(x[f.feature]), x[f.feature], f.median) - f.mean) / f.deviation)
           ))) AS scores
    FROM inputs JOIN saved_models USING (model_name)
), masses AS (
    SELECT *, list_transform(scores, lambda score: exp(score - list_max(scores))) AS mass
    FROM linear
), shares AS (
    SELECT *, list_transform(mass, lambda part: part / list_sum(mass)) AS p FROM masses
)
SELECT * EXCLUDE (scores, mass, p),
       ['A', 'D', 'H'][list_position(p, list_max(p))] AS pred_ftr,
       p[1] AS pred_proba_a, p[2] AS pred_proba_d, p[3] AS pred_proba_h,
       list_max(p) AS pred_confidence, list_sort(p)[3] - list_sort(p)[2] AS pred_margin
FROM shares
