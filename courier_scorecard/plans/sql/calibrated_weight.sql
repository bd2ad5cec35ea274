-- needs: weight_calibration
SELECT run_date, bb_eff, baseline_eff, bb_weight, fallback FROM weight_calibration
