SELECT * FROM (
    SELECT school_type, avg((truth = pred_class)::INT) AS accuracy,
           avg((truth = pred_class)::INT) FILTER (truth = 'Above') AS sens,
           avg((truth = pred_class)::INT) FILTER (truth = 'Below') AS spec,
           avg(((truth = 'Above')::INT - p) ** 2) AS brier
    FROM school_predictions
    GROUP BY school_type
)
UNPIVOT INCLUDE NULLS (estimate FOR metric IN (accuracy, sens, spec, brier))
