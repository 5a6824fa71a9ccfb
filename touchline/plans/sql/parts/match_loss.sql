-- A scored row's log loss.
-ln(least(greatest(${true_probability}, pow(2, -52)), 1 - pow(2, -52)))
