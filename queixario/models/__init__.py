"""Models for trend forecasting, grade imputation, theme classification and document content extraction."""
