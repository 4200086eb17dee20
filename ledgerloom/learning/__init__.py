"""Models trained on ledgers and statements: categorisation, forecasting, segmentation and layout inference."""
