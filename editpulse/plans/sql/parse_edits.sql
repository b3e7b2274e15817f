@PARSED@
